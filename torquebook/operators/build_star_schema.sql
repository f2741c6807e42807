-- Rows held by each star table after a first run.
SELECT 'fact' AS table_name, count(*) AS row_count FROM ev_sales
UNION ALL SELECT 'dim_date', count(DISTINCT sale_date) FROM ev_sales
UNION ALL SELECT 'dim_region', count(*) FROM region_ref
UNION ALL SELECT 'dim_brand', count(*) FROM (SELECT DISTINCT brand, vehicle_type, model FROM ev_sales)
