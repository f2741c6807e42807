-- Core measures by census region and calendar year.
WITH s AS (
    SELECT *,
        CAST(sale_price_usd * 100 AS BIGINT) AS price_c,
        CAST(net_price_usd * 100 AS BIGINT) AS net_c,
        CAST(federal_tax_credit * 100 AS BIGINT) AS credit_c,
        CAST(dealer_revenue_usd * 100 AS BIGINT) AS dealer_c,
        CAST(satisfaction_score * 10 AS BIGINT) AS sat_tenths,
        CAST(dealer_margin_pct * 10000 AS BIGINT) AS margin_u,
        CASE WHEN vehicle_type = 'BEV' THEN 1 ELSE 0 END AS is_bev,
        CASE WHEN incentive_applied THEN 1 ELSE 0 END AS is_inc
    FROM ev_sales
),
c AS (SELECT s.*, r.census_region FROM s LEFT JOIN region_ref r ON r.region_name = s.region),
g AS (SELECT census_region, CAST(year(sale_date) AS INTEGER) AS sale_year,
        count(*) AS n, CAST(sum(price_c) AS HUGEINT) AS rev_c, sum(sale_price_usd) AS revenue, sum(is_bev) AS bev
    FROM c GROUP BY ALL)
SELECT census_region, sale_year,
    CAST(n AS BIGINT) AS total_transactions,
    CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CAST(rev_c AS DOUBLE) / (100 * n) AS avg_sale_price,
    CAST(bev AS DOUBLE) / n AS bev_penetration
FROM g
