-- Charging type mix of battery-electric sales per state and calendar year of sale.
WITH g AS (
    SELECT region, year(sale_date) AS sale_year, charging_type, count(*) AS bev_sales
    FROM ev_sales
    WHERE vehicle_type = 'BEV'
    GROUP BY ALL
)
SELECT region, sale_year, charging_type,
    CAST(bev_sales AS BIGINT) AS bev_sales,
    CAST(bev_sales AS DOUBLE) / sum(bev_sales) OVER (PARTITION BY region, sale_year) AS share
FROM g
