-- Per-brand shares, price range, satisfaction and two rankings.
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
    SELECT brand,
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
t AS (SELECT *, sum(n) OVER () AS all_n, sum(rev_c) OVER () AS all_rev_c,
        CASE WHEN sat_n = 0 THEN NULL ELSE CAST(sat_t AS DECIMAL(38,0)) / sat_n END AS sat_key FROM g)
SELECT brand,
    CAST(n AS BIGINT) AS units_sold,
    CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS revenue_millions,
    CASE WHEN (all_n) = 0 THEN NULL ELSE CAST(sign(100 * (n)) * ((2 * abs(100 * (n)) * 100 + (all_n)) // (2 * (all_n))) AS DOUBLE) / 100 END AS unit_market_share_pct,
    CASE WHEN (all_rev_c) = 0 THEN NULL ELSE CAST(sign(100 * (rev_c)) * ((2 * abs(100 * (rev_c)) * 100 + (all_rev_c)) // (2 * (all_rev_c))) AS DOUBLE) / 100 END AS rev_market_share_pct,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 100 END AS avg_price,
    CAST(price_min AS DOUBLE) AS min_price,
    CAST(price_max AS DOUBLE) AS max_price,
    CASE WHEN (10 * sat_n) = 0 THEN NULL ELSE CAST(sign(sat_t) * ((2 * abs(sat_t) * 1000 + (10 * sat_n)) // (2 * (10 * sat_n))) AS DOUBLE) / 1000 END AS avg_satisfaction,
    CASE WHEN (n) = 0 THEN NULL ELSE CAST(sign(100 * (inc)) * ((2 * abs(100 * (inc)) * 100 + (n)) // (2 * (n))) AS DOUBLE) / 100 END AS incentive_rate_pct,
    CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(dealer_c) * ((2 * abs(dealer_c) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS dealer_revenue_millions,
    CAST(rank() OVER (ORDER BY rev_c DESC) AS INTEGER) AS revenue_rank,
    CAST(dense_rank() OVER (ORDER BY sat_t * 1.0 / nullif(sat_n, 0) DESC NULLS LAST) AS INTEGER) AS satisfaction_rank
FROM t
