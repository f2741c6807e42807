-- Seven KPIs overall, per month of sale and per powertrain.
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
    SELECT CASE WHEN grouping(m) = 1 AND grouping(vehicle_type) = 1 THEN 'all'
                WHEN grouping(vehicle_type) = 1 THEN 'month' ELSE 'vehicle_type' END AS level,
        m AS month_start, vehicle_type,
        count(*) AS n, CAST(sum(price_c) AS HUGEINT) AS rev_c, sum(sale_price_usd) AS revenue, sum(net_price_usd) AS net,
        sum(is_bev) AS bev, sum(is_inc) AS inc, CAST(sum(sat_tenths) AS HUGEINT) AS sat_t, count(sat_tenths) AS sat_n
    FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM s)
    GROUP BY GROUPING SETS ((), (m), (vehicle_type))
)
SELECT level, month_start, vehicle_type,
    CAST(n AS BIGINT) AS total_transactions,
    CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CAST(rev_c AS DOUBLE) / (100 * n) AS avg_sale_price,
    CAST(net AS DECIMAL(22,2)) AS net_revenue,
    CAST(bev AS DOUBLE) / n AS bev_penetration,
    CAST(inc AS DOUBLE) / n AS incentive_rate,
    CASE WHEN sat_n = 0 THEN NULL ELSE CAST(sat_t AS DOUBLE) / (10 * sat_n) END AS avg_satisfaction
FROM g
