-- Each period's last calendar day ends a window of three months.
WITH grains AS (SELECT unnest(['day', 'month', 'quarter', 'year']) AS grain),
periods AS (
    SELECT DISTINCT grain, CAST(date_trunc(grain, sale_date) AS DATE) AS period_start FROM ev_sales, grains
),
ends AS (
    SELECT *, CAST(period_start + CASE grain WHEN 'day' THEN INTERVAL 1 DAY WHEN 'month' THEN INTERVAL 1 MONTH
        WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END - INTERVAL 1 DAY AS DATE) AS e
    FROM periods
),
windows AS (
    SELECT *, CASE WHEN e = last_day(e) THEN CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE)
        ELSE CAST(e - INTERVAL 3 MONTH + INTERVAL 1 DAY AS DATE) END AS s
    FROM ends
),
daily AS (SELECT sale_date, count(*) AS n, sum(sale_price_usd) AS revenue FROM ev_sales GROUP BY sale_date)
SELECT grain, period_start, CAST(sum(revenue) AS DOUBLE) / sum(n) AS rolling_3m_avg_price
FROM windows JOIN daily ON sale_date BETWEEN s AND e
GROUP BY grain, period_start
