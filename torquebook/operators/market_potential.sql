-- Five-factor potential score per state with rank and tier.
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
    SELECT region,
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
p AS (SELECT *, CASE WHEN sat_n = 0 THEN NULL ELSE CASE WHEN ((10000000 * n * sat_n)) = 0 THEN NULL ELSE CAST(sign((3 * rev_c * sat_n + 500 * n * n * sat_n + 20000000 * inc * sat_n + 300000 * sat_t * n + 10000000 * bev * sat_n)) * ((2 * abs((3 * rev_c * sat_n + 500 * n * n * sat_n + 20000000 * inc * sat_n + 300000 * sat_t * n + 10000000 * bev * sat_n)) * 100 + ((10000000 * n * sat_n))) // (2 * ((10000000 * n * sat_n)))) AS DOUBLE) / 100 END END AS score FROM g)
SELECT region,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 1 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 1 END AS avg_price_usd,
    CAST(n AS BIGINT) AS total_volume,
    printf('%.1f', CASE WHEN (n) = 0 THEN NULL ELSE CAST(sign(100 * (inc)) * ((2 * abs(100 * (inc)) * 10 + (n)) // (2 * (n))) AS DOUBLE) / 10 END) || '%' AS incentive_rate,
    CASE WHEN (10 * sat_n) = 0 THEN NULL ELSE CAST(sign(sat_t) * ((2 * abs(sat_t) * 100 + (10 * sat_n)) // (2 * (10 * sat_n))) AS DOUBLE) / 100 END AS satisfaction,
    printf('%.1f', CASE WHEN (n) = 0 THEN NULL ELSE CAST(sign(100 * (bev)) * ((2 * abs(100 * (bev)) * 10 + (n)) // (2 * (n))) AS DOUBLE) / 10 END) || '%' AS bev_penetration,
    score AS potential_score,
    CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) AS market_priority_rank,
    CASE WHEN rank() OVER (ORDER BY score DESC NULLS LAST) <= 3 THEN '🔥 Tier 1 - Priority'
         WHEN rank() OVER (ORDER BY score DESC NULLS LAST) <= 7 THEN '⭐ Tier 2 - Growth'
         ELSE '📌 Tier 3 - Develop' END AS market_tier
FROM p
