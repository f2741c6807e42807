WITH months AS (
    SELECT brand, model, CAST(date_trunc('month', sale_date) AS DATE) AS m, count(*) AS n FROM ev_sales GROUP BY ALL
),
marked AS (
    SELECT *, min(m) OVER w AS first_month, row_number() OVER (PARTITION BY brand, model ORDER BY n DESC, m) AS place
    FROM months WINDOW w AS (PARTITION BY brand, model)
)
SELECT brand, model, min(m) AS first_month, max(m) AS last_month, sum(n) AS units,
    max(m) FILTER (place = 1) AS peak_month, max(n) AS peak_units,
    sum(n) FILTER (m < first_month + INTERVAL 12 MONTH) AS units_first_12_months
FROM marked
GROUP BY brand, model
