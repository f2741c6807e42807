-- Distinct brand, powertrain and model combinations.
SELECT DISTINCT brand, vehicle_type, model FROM ev_sales
