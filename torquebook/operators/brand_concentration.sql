-- Brand concentration per state and calendar year of sale: brand count,
-- leading brand's unit share and the Herfindahl-Hirschman index of unit shares.
WITH per_brand AS (
    SELECT region, year(sale_date) AS sale_year, brand, count(*) AS n
    FROM ev_sales
    GROUP BY ALL
)
SELECT region, sale_year,
    CAST(sum(n) AS BIGINT) AS transactions,
    CAST(count(*) AS BIGINT) AS brands,
    max(n) / sum(n) AS leader_share,
    CAST(sum(CAST(n AS HUGEINT) * n) * 10000 AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * sum(n)) AS hhi
FROM per_brand
GROUP BY region, sale_year
