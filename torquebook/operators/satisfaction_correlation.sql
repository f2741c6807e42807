-- Pearson correlation of rating with price, incentive and DC fast charging per powertrain.
WITH r AS (
    SELECT vehicle_type, CAST(satisfaction_score AS DOUBLE) AS y, CAST(sale_price_usd AS DOUBLE) AS price,
        CASE WHEN incentive_applied THEN 1.0 ELSE 0.0 END AS inc,
        CASE WHEN charging_type = 'DC Fast' THEN 1.0 ELSE 0.0 END AS dc
    FROM ev_sales WHERE satisfaction_score IS NOT NULL
)
SELECT vehicle_type, count(*) AS rated_rows,
    CASE WHEN count(*) < 2 OR var_pop(price) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(y, price) END AS corr_price,
    CASE WHEN count(*) < 2 OR var_pop(inc) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(y, inc) END AS corr_incentive,
    CASE WHEN count(*) < 2 OR var_pop(dc) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(y, dc) END AS corr_dc_fast
FROM r GROUP BY vehicle_type
