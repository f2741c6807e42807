-- State code, revenue share and state by year revenue.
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
g AS (SELECT region, CAST(sum(price_c) AS HUGEINT) AS rev_c, sum(sale_price_usd) AS revenue, CAST(sum(CASE WHEN year = 2019 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2019, CAST(sum(CASE WHEN year = 2020 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2020, CAST(sum(CASE WHEN year = 2021 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2021, CAST(sum(CASE WHEN year = 2022 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2022, CAST(sum(CASE WHEN year = 2023 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2023, CAST(sum(CASE WHEN year = 2024 THEN sale_price_usd END) AS DECIMAL(22,2)) AS revenue_2024
    FROM s GROUP BY region),
t AS (SELECT *, sum(rev_c) OVER () AS all_rev_c FROM g)
SELECT t.region, r.state_code,
    CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CASE WHEN (all_rev_c) = 0 THEN NULL ELSE CAST(sign(100 * (rev_c)) * ((2 * abs(100 * (rev_c)) * 100 + (all_rev_c)) // (2 * (all_rev_c))) AS DOUBLE) / 100 END AS revenue_share_pct,
    revenue_2019, revenue_2020, revenue_2021, revenue_2022, revenue_2023, revenue_2024
FROM t LEFT JOIN region_ref r ON r.region_name = t.region
