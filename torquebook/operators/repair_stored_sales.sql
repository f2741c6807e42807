-- The fact with one spelling per state and brand, and period and net price as the sale has them.
WITH f AS (
    SELECT *, lower(regexp_replace(trim(region, ' '), ' +', ' ', 'g')) AS region_key, lower(regexp_replace(trim(brand, ' '), ' +', ' ', 'g')) AS brand_key
    FROM ev_sales
),
br AS (
    SELECT region_key, region AS name FROM f GROUP BY region_key, region
    QUALIFY row_number() OVER (PARTITION BY region_key ORDER BY count(*) DESC, region) = 1
),
bb AS (
    SELECT brand_key, brand AS name FROM f GROUP BY brand_key, brand
    QUALIFY row_number() OVER (PARTITION BY brand_key ORDER BY count(*) DESC, brand) = 1
),
rr AS (
    SELECT lower(regexp_replace(trim(region_name, ' '), ' +', ' ', 'g')) AS region_key, region_name AS name FROM region_ref
    QUALIFY row_number() OVER (PARTITION BY region_key ORDER BY region_id) = 1
),
new AS (
    SELECT f.transaction_id, year(sale_date) AS year, 'Q' || quarter(sale_date) AS quarter, month(sale_date) AS month, coalesce(rr.name, br.name) AS region, bb.name AS brand, CAST(sale_price_usd - federal_tax_credit AS DECIMAL(12,2)) AS net_price_usd
    FROM f JOIN br USING (region_key) JOIN bb USING (brand_key) LEFT JOIN rr USING (region_key)
)
SELECT ev_sales.transaction_id, ev_sales.sale_date, new.year, new.quarter, new.month, new.region, new.brand, ev_sales.model, ev_sales.vehicle_type, ev_sales.sale_price_usd, ev_sales.electric_range_miles, ev_sales.charging_type, ev_sales.customer_segment, ev_sales.incentive_applied, ev_sales.federal_tax_credit, new.net_price_usd, ev_sales.satisfaction_score, ev_sales.dealer_margin_pct, ev_sales.dealer_revenue_usd,
    CAST(ev_sales.created_at AS TIMESTAMP) AS created_at,
    list_filter([CASE WHEN new.year <> ev_sales.year THEN 'year' END, CASE WHEN new.quarter <> ev_sales.quarter THEN 'quarter' END, CASE WHEN new.month <> ev_sales.month THEN 'month' END, CASE WHEN new.region <> ev_sales.region THEN 'region' END, CASE WHEN new.brand <> ev_sales.brand THEN 'brand' END, CASE WHEN new.net_price_usd <> ev_sales.net_price_usd THEN 'net_price_usd' END], lambda x: x IS NOT NULL) AS repaired
FROM ev_sales JOIN new USING (transaction_id)
