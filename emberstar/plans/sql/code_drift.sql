WITH coded AS (
  SELECT export_date,
  primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other,
  detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary,
  ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition,
  structure_type, structure_status, fire_spread, detectors_present, detector_operation,
  detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present,
  automatic_extinguishing_system_type, automatic_extinguishing_system_perfomance,
  automatic_extinguishing_system_failure_reason
  FROM clean_incidents
), long AS (
  SELECT column_name || '_dimension' AS dimension, export_date,
    regexp_extract(value, '^([^ \t\n\r\f\x0B]+)', 1) AS id,
    regexp_extract(value, '(?s)^[^ \t\n\r\f\x0B]+[ \t\n\r\f\x0B]+(.*)$', 1) AS description
  FROM (UNPIVOT coded ON COLUMNS(* EXCLUDE (export_date)) INTO NAME column_name VALUE value)
), months AS (
  SELECT date_trunc('month', export_date)::DATE AS month, count(*) AS m,
    lag(date_trunc('month', export_date)::DATE) OVER (ORDER BY date_trunc('month', export_date)) AS before
  FROM clean_incidents GROUP BY date_trunc('month', export_date)
), codes AS (
  SELECT dimension, date_trunc('month', export_date)::DATE AS month, id, count(*) AS n FROM long GROUP BY ALL
), found AS (
  SELECT dimension, month, id FROM codes
  UNION
  SELECT c.dimension, t.month, c.id FROM codes c JOIN months t ON t.before = c.month
), pairs AS (
  SELECT f.*, coalesce(c.n, 0) AS rows, coalesce(p.n, 0) AS previous_rows, t.m, b.m AS n
  FROM found f JOIN months t USING (month) JOIN months b ON b.month = t.before
  LEFT JOIN codes c ON (c.dimension, c.month, c.id) = (f.dimension, f.month, f.id)
  LEFT JOIN codes p ON (p.dimension, p.month, p.id) = (f.dimension, t.before, f.id)
), shares AS (
  SELECT *, rows / m AS share, previous_rows / n AS previous_share, (rows + previous_rows) / (m + n) AS p FROM pairs
), scored AS (
  SELECT *, CASE WHEN p = 1 THEN 0 ELSE (share - previous_share) / sqrt(p * (1 - p) * (1 / m + 1 / n)) END AS z FROM shares
)
SELECT dimension, month, id, rows::BIGINT AS rows, previous_rows::BIGINT AS previous_rows, share, previous_share, z,
  abs(z) >= 4 AS drifted, sum(abs(share - previous_share)) OVER (PARTITION BY dimension, month) / 2 AS distance
FROM scored
