WITH bought AS (SELECT * FROM ev_sales JOIN sale_parties USING (transaction_id) WHERE customer_id IS NOT NULL),
days AS (SELECT DISTINCT customer_id, sale_date FROM bought),
gaps AS (
    SELECT customer_id, sale_date, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM days
)
SELECT customer_segment, count(*) AS purchases, count(gap) AS repeat_purchases, count(gap) / count(*) AS repeat_rate,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers,
    avg(gap) AS avg_days_since_previous
FROM bought JOIN gaps USING (customer_id, sale_date)
GROUP BY customer_segment
