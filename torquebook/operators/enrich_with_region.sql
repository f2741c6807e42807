-- Region attributes for every sale; unlisted states keep NULLs.
SELECT s.transaction_id, s.region, r.state_code, r.timezone, r.census_region
FROM ev_sales s LEFT JOIN region_ref r ON r.region_name = s.region
