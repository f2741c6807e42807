-- Price per mile of electric range, with mean price and range, per brand,
-- model and powertrain.
SELECT brand, model, vehicle_type,
    CAST(count(*) AS BIGINT) AS units,
    CAST(sum(sale_price_usd) AS DOUBLE) / count(*) AS avg_price_usd,
    CAST(sum(electric_range_miles) AS DOUBLE) / count(*) AS avg_range_miles,
    CASE WHEN sum(electric_range_miles) = 0 THEN NULL
         ELSE CAST(sum(sale_price_usd) AS DOUBLE) / sum(electric_range_miles) END AS price_per_range_mile
FROM ev_sales
GROUP BY ALL
