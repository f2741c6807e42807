-- Incentive groups per powertrain and the price lift against sales without incentive.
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
    SELECT vehicle_type, incentive_applied,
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
b AS (SELECT *, max(CASE WHEN NOT incentive_applied THEN rev_c END) OVER (PARTITION BY vehicle_type) AS base_rev_c,
        max(CASE WHEN NOT incentive_applied THEN n END) OVER (PARTITION BY vehicle_type) AS base_n FROM g)
SELECT vehicle_type, incentive_applied,
    CAST(n AS BIGINT) AS transactions,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 1 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 1 END AS avg_gross_price,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(net_c) * ((2 * abs(net_c) * 1 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 1 END AS avg_net_price,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(credit_c) * ((2 * abs(credit_c) * 1 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 1 END AS avg_credit_received,
    CASE WHEN (10 * sat_n) = 0 THEN NULL ELSE CAST(sign(sat_t) * ((2 * abs(sat_t) * 1000 + (10 * sat_n)) // (2 * (10 * sat_n))) AS DOUBLE) / 1000 END AS avg_satisfaction,
    CASE WHEN base_n IS NULL THEN NULL ELSE CASE WHEN (100 * n * base_n) = 0 THEN NULL ELSE CAST(sign(rev_c * base_n - base_rev_c * n) * ((2 * abs(rev_c * base_n - base_rev_c * n) * 1 + (100 * n * base_n)) // (2 * (100 * n * base_n))) AS DOUBLE) / 1 END END AS price_lift_from_incentive
FROM b
