-- Revenue per state and month of sale, with growth over the immediately
-- preceding calendar month (NULL when that month had no sales).
WITH g AS (
    SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
        count(*) AS transactions, sum(sale_price_usd) AS revenue
    FROM ev_sales
    GROUP BY ALL
)
SELECT cur.region, cur.month_start,
    CAST(cur.transactions AS BIGINT) AS transactions,
    CAST(cur.revenue AS DOUBLE) AS revenue,
    CAST(prev.revenue AS DOUBLE) AS prior_month_revenue,
    CASE WHEN prev.revenue = 0 THEN NULL
         ELSE CAST((cur.revenue - prev.revenue) AS DOUBLE) / CAST(prev.revenue AS DOUBLE) END AS mom_growth
FROM g AS cur
LEFT JOIN g AS prev
    ON prev.region = cur.region AND prev.month_start = CAST(cur.month_start - INTERVAL 1 MONTH AS DATE)
