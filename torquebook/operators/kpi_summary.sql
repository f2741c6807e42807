-- Nine headline figures as formatted text.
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
    SELECT 1 AS one,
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
f AS (SELECT
        CAST(n AS BIGINT) AS n_total,
        CASE WHEN (100000000000) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + (100000000000)) // (2 * (100000000000))) AS DOUBLE) / 100 END AS rev_b,
        CASE WHEN (100000000000) = 0 THEN NULL ELSE CAST(sign(net_c) * ((2 * abs(net_c) * 100 + (100000000000)) // (2 * (100000000000))) AS DOUBLE) / 100 END AS net_b,
        CASE WHEN (100 * n) = 0 THEN NULL ELSE CAST(sign(rev_c) * ((2 * abs(rev_c) * 1 + (100 * n)) // (2 * (100 * n))) AS DOUBLE) / 1 END AS mean_price,
        CASE WHEN (n) = 0 THEN NULL ELSE CAST(sign(100 * (bev)) * ((2 * abs(100 * (bev)) * 10 + (n)) // (2 * (n))) AS DOUBLE) / 10 END AS bev_pct,
        CASE WHEN (n) = 0 THEN NULL ELSE CAST(sign(100 * (inc)) * ((2 * abs(100 * (inc)) * 10 + (n)) // (2 * (n))) AS DOUBLE) / 10 END AS inc_pct,
        CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(credit_c) * ((2 * abs(credit_c) * 10 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 10 END AS credit_m,
        CASE WHEN (100000000) = 0 THEN NULL ELSE CAST(sign(dealer_c) * ((2 * abs(dealer_c) * 10 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 10 END AS dealer_m,
        CASE WHEN (10 * sat_n) = 0 THEN NULL ELSE CAST(sign(sat_t) * ((2 * abs(sat_t) * 100 + (10 * sat_n)) // (2 * (10 * sat_n))) AS DOUBLE) / 100 END AS sat
    FROM g)
SELECT kpi, value, unit FROM (
    SELECT 'Total Transactions' AS kpi, format('{:,}', n_total) AS value, 'Records' AS unit FROM f
    UNION ALL SELECT 'Total Revenue ($B)', format('{:,.2f}', rev_b), 'Billion USD' FROM f
    UNION ALL SELECT 'Net Revenue ($B)', format('{:,.2f}', net_b), 'Billion USD' FROM f
    UNION ALL SELECT 'Avg Sale Price', format('{:,.0f}', mean_price), 'USD' FROM f
    UNION ALL SELECT 'BEV Market Share', format('{:,.1f}', bev_pct) || '%', 'Percent' FROM f
    UNION ALL SELECT 'Incentive Rate', format('{:,.1f}', inc_pct) || '%', 'Percent' FROM f
    UNION ALL SELECT 'Tax Credits Issued', format('{:,.1f}', credit_m), 'Million USD' FROM f
    UNION ALL SELECT 'Dealer Revenue ($M)', format('{:,.1f}', dealer_m), 'Million USD' FROM f
    UNION ALL SELECT 'Avg Satisfaction', format('{:,.2f}', sat), '/ 5.0' FROM f
)
