-- Loaded files that got further lines afterwards.
WITH late AS (
    SELECT source_file, count(*) AS late_lines, min(landed_at) AS first_late_at
    FROM sales_csv_next n
    WHERE NOT EXISTS (SELECT 1 FROM sales_csv_landing l WHERE l.source_file = n.source_file AND l.line_no = n.line_no)
    GROUP BY source_file
)
SELECT source_file, count(*) AS loaded_lines, any_value(late_lines) AS late_lines, any_value(first_late_at) AS first_late_at
FROM sales_csv_landing JOIN late USING (source_file)
GROUP BY source_file
