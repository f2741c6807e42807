-- Rows returned by each published view.
SELECT 'vw_regional_summary' AS view_name, count(*) AS row_count
FROM (SELECT DISTINCT region, year, quarter, vehicle_type, customer_segment FROM ev_sales)
UNION ALL
SELECT 'vw_brand_performance', count(*) FROM (SELECT DISTINCT brand, model, vehicle_type, year, region FROM ev_sales)
UNION ALL
SELECT 'vw_monthly_trends', count(*) FROM (SELECT DISTINCT strftime(sale_date, '%Y-%m-01'), year, quarter FROM ev_sales)
