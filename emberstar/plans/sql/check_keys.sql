WITH pairs AS (
  SELECT export_date, id, count(*) AS n FROM clean_incidents WHERE id IS NOT NULL GROUP BY 1, 2
), firsts AS (
  SELECT id, min(export_date) AS first_export FROM pairs GROUP BY id
), per_key AS (
  SELECT p.export_date,
    count(*) FILTER (WHERE p.n > 1)::BIGINT AS repeated_ids,
    coalesce(sum(p.n) FILTER (WHERE p.n > 1), 0)::BIGINT AS rows_with_repeated_ids,
    count(*) FILTER (WHERE p.export_date > f.first_export)::BIGINT AS carried_ids
  FROM pairs p JOIN firsts f USING (id) GROUP BY p.export_date
), per_row AS (
  SELECT export_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids
  FROM clean_incidents GROUP BY export_date
)
SELECT r.export_date, r.rows, r.null_ids, coalesce(k.repeated_ids, 0)::BIGINT AS repeated_ids,
  coalesce(k.rows_with_repeated_ids, 0)::BIGINT AS rows_with_repeated_ids, coalesce(k.carried_ids, 0)::BIGINT AS carried_ids
FROM per_row r LEFT JOIN per_key k USING (export_date)
