WITH per_export AS (
  SELECT export_date, max(incident_date) AS batch_max FROM clean_incidents GROUP BY export_date
), cursors AS (
  SELECT export_date,
    max(batch_max) OVER (ORDER BY export_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_date,
    row_number() OVER (ORDER BY export_date) = 1 AS first_build
  FROM per_export
), delta AS (
  SELECT f.* FROM clean_incidents f JOIN cursors c USING (export_date)
  WHERE c.first_build OR c.cursor_date IS NULL OR f.incident_date > c.cursor_date
), last_export AS (
  SELECT id, max(export_date) AS last_date FROM delta WHERE id IS NOT NULL GROUP BY id
)
SELECT d.* FROM delta d LEFT JOIN last_export l ON d.id = l.id
WHERE d.id IS NULL OR d.export_date = l.last_date
