-- Yearly powertrain share, its change and the revenue change.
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
g AS (
    SELECT year, vehicle_type,
        CAST(count(*) AS HUGEINT) AS n,
        CAST(sum(price_c) AS HUGEINT) AS rev_c,
        sum(sale_price_usd) AS revenue,
        CAST(sum(net_c) AS HUGEINT) AS net_c,
        CAST(sum(credit_c) AS HUGEINT) AS credit_c,
        sum(federal_tax_credit) AS credits,
        CAST(sum(dealer_c) AS HUGEINT) AS dealer_c,
        sum(dealer_revenue_usd) AS dealer,
        CAST(sum(sat_tenths) AS HUGEINT) AS sat_t,
        CAST(count(sat_tenths) AS HUGEINT) AS sat_n,
        CAST(sum(is_bev) AS HUGEINT) AS bev,
        CAST(sum(is_inc) AS HUGEINT) AS inc,
        CAST(sum(electric_range_miles) AS HUGEINT) AS range_sum,
        CAST(sum(margin_u) AS HUGEINT) AS margin_u,
        min(sale_price_usd) AS price_min,
        max(sale_price_usd) AS price_max,
        min(satisfaction_score) AS sat_min,
        max(satisfaction_score) AS sat_max
    FROM s 
    GROUP BY ALL
),
t AS (SELECT *, sum(n) OVER (PARTITION BY year) AS y_n FROM g),
l AS (SELECT *, lag(n) OVER w AS pn, lag(y_n) OVER w AS py_n, lag(revenue) OVER w AS prev_revenue
    FROM t WINDOW w AS (PARTITION BY vehicle_type ORDER BY year))
SELECT year, vehicle_type,
    CAST(n AS BIGINT) AS units,
    CASE WHEN (y_n) = 0 THEN NULL ELSE CAST(sign(100 * (n)) * ((2 * abs(100 * (n)) * 100 + (y_n)) // (2 * (y_n))) AS DOUBLE) / 100 END AS type_share_pct,
    CASE WHEN pn IS NULL THEN NULL ELSE CASE WHEN (y_n * py_n) = 0 THEN NULL ELSE CAST(sign(100 * (n * py_n - pn * y_n)) * ((2 * abs(100 * (n * py_n - pn * y_n)) * 100 + (y_n * py_n)) // (2 * (y_n * py_n))) AS DOUBLE) / 100 END END AS share_change_pts,
    CAST(revenue AS DECIMAL(22,2)) AS revenue,
    CAST(revenue - prev_revenue AS DECIMAL(23,2)) AS revenue_change
FROM l
