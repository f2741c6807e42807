-- Rows breaking each unenforced relation of the fact.
WITH c AS (
    SELECT
        count(*) AS rows_checked,
        count_if(net_price_usd <> sale_price_usd - federal_tax_credit) AS net_price,
        count_if(federal_tax_credit NOT IN (0, 3750, 7500)) AS credit_value,
        count_if(year <> year(sale_date) OR month <> month(sale_date) OR quarter <> 'Q' || quarter(sale_date)) AS period,
        count_if(region NOT IN (SELECT region_name FROM region_ref)) AS region_fk,
        count_if(vehicle_type NOT IN ('BEV', 'PHEV', 'HEV')) AS vehicle_type_domain,
        count_if(customer_segment NOT IN ('Individual', 'Fleet', 'Commercial', 'Government')) AS segment_domain,
        count_if(charging_type NOT IN ('DC Fast', 'Level 2', 'Both', 'N/A')) AS charging_domain
    FROM ev_sales
)
SELECT rule, violations, rows_checked FROM c
UNPIVOT (violations FOR rule IN (net_price, credit_value, period, region_fk, vehicle_type_domain, segment_domain, charging_domain))
