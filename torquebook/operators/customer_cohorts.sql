WITH bought AS (
    SELECT customer_id, year(sale_date) AS y, sale_price_usd, min(year(sale_date)) OVER (PARTITION BY customer_id) AS cohort_year
    FROM ev_sales JOIN sale_parties USING (transaction_id)
    WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_year, count(DISTINCT customer_id) AS everyone FROM bought GROUP BY cohort_year)
SELECT cohort_year, y - cohort_year AS years_since, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
    sum(sale_price_usd) AS revenue, count(DISTINCT customer_id) / any_value(everyone) AS retention
FROM bought JOIN sizes USING (cohort_year)
GROUP BY cohort_year, y
