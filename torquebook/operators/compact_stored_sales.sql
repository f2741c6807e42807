-- Rewriting the fact into other files changes no row.
SELECT transaction_id, sale_date, year, quarter, month, region, brand, model, vehicle_type, sale_price_usd,
    electric_range_miles, charging_type, customer_segment, incentive_applied, federal_tax_credit, net_price_usd,
    satisfaction_score, dealer_margin_pct, dealer_revenue_usd, CAST(created_at AS TIMESTAMP) AS created_at
FROM ev_sales
