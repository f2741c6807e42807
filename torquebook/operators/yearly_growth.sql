-- Growth per stored year against the previous year present, with running revenue.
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
    SELECT year,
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
w AS (
    SELECT *, lag(n) OVER (ORDER BY year) AS prev_n, lag(rev_c) OVER (ORDER BY year) AS prev_rev_c,
        sum(rev_c) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rev_c
    FROM g
)
SELECT year,
    CAST(n AS BIGINT) AS transactions,
    CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS revenue_millions,
    CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 100 END AS avg_price_usd,
    CAST(prev_n AS BIGINT) AS prev_year_transactions,
    CASE WHEN (prev_n) = 0 THEN NULL ELSE CAST(sign(100 * (n - prev_n)) * ((2 * abs(100 * (n - prev_n)) * 100 + (prev_n)) // (2 * (prev_n))) AS DOUBLE) / 100 END AS yoy_txn_growth_pct,
    CASE WHEN (prev_rev_c) = 0 THEN NULL ELSE CAST(sign(100 * (rev_c - prev_rev_c)) * ((2 * abs(100 * (rev_c - prev_rev_c)) * 100 + (prev_rev_c)) // (2 * (prev_rev_c))) AS DOUBLE) / 100 END AS yoy_rev_growth_pct,
    CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(cum_rev_c) * ((2 * abs(cum_rev_c) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS cumulative_revenue_m,
    CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(credit_c) * ((2 * abs(credit_c) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS tax_credits_millions,
    CASE WHEN (10 * sat_n) = 0 THEN NULL ELSE CAST(sign(sat_t) * ((2 * abs(sat_t) * 1000 + (10 * sat_n)) // (2 * (10 * sat_n))) AS DOUBLE) / 1000 END AS avg_satisfaction
FROM w
