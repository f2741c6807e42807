-- Segment by powertrain matrix of units and mean price.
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
g AS (SELECT customer_segment, CAST(sum(CASE WHEN vehicle_type = 'BEV' THEN 1 ELSE 0 END) AS HUGEINT) AS n_BEV, CAST(sum(CASE WHEN vehicle_type = 'BEV' THEN price_c END) AS HUGEINT) AS c_BEV, CAST(sum(CASE WHEN vehicle_type = 'PHEV' THEN 1 ELSE 0 END) AS HUGEINT) AS n_PHEV, CAST(sum(CASE WHEN vehicle_type = 'PHEV' THEN price_c END) AS HUGEINT) AS c_PHEV, CAST(sum(CASE WHEN vehicle_type = 'HEV' THEN 1 ELSE 0 END) AS HUGEINT) AS n_HEV, CAST(sum(CASE WHEN vehicle_type = 'HEV' THEN price_c END) AS HUGEINT) AS c_HEV FROM s GROUP BY customer_segment)
SELECT customer_segment,
    CAST(n_BEV AS BIGINT) AS units_bev, CAST(n_PHEV AS BIGINT) AS units_phev, CAST(n_HEV AS BIGINT) AS units_hev,
    CASE WHEN (100 * n_BEV) = 0 THEN NULL ELSE CAST(sign(c_BEV) * ((2 * abs(c_BEV) * 1 + (100 * n_BEV)) // (2 * (100 * n_BEV))) AS DOUBLE) / 1 END AS avg_price_bev,
    CASE WHEN (100 * n_PHEV) = 0 THEN NULL ELSE CAST(sign(c_PHEV) * ((2 * abs(c_PHEV) * 1 + (100 * n_PHEV)) // (2 * (100 * n_PHEV))) AS DOUBLE) / 1 END AS avg_price_phev,
    CASE WHEN (100 * n_HEV) = 0 THEN NULL ELSE CAST(sign(c_HEV) * ((2 * abs(c_HEV) * 1 + (100 * n_HEV)) // (2 * (100 * n_HEV))) AS DOUBLE) / 1 END AS avg_price_hev
FROM g
