-- Mean price per state and calendar year.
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
    SELECT region, CAST(year(sale_date) AS INTEGER) AS sale_year,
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
)
SELECT region, sale_year, CAST(rev_c AS DOUBLE) / (100 * n) AS avg_sale_price FROM g
