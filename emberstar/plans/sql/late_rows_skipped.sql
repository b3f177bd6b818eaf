WITH per_export AS (
  SELECT export_date, max(incident_date) AS batch_max FROM clean_incidents GROUP BY export_date
), cursors AS (
  SELECT export_date,
    max(batch_max) OVER (ORDER BY export_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_date,
    row_number() OVER (ORDER BY export_date) = 1 AS first_build
  FROM per_export
)
SELECT f.*, CASE WHEN f.incident_date IS NULL THEN 'null_date' ELSE 'not_newer' END AS reason, c.cursor_date
FROM clean_incidents f JOIN cursors c USING (export_date)
WHERE NOT c.first_build AND c.cursor_date IS NOT NULL
  AND NOT coalesce(f.incident_date > c.cursor_date, false)
