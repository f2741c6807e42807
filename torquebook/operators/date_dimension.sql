-- Calendar attributes of each sale date.
SELECT d AS date_key,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter_num,
    'Q' || quarter(d) AS quarter_label,
    CAST(month(d) AS INTEGER) AS month_num,
    monthname(d) AS month_name,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    dayname(d) AS day_name,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
         WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS half_year
FROM (SELECT DISTINCT sale_date AS d FROM ev_sales)
