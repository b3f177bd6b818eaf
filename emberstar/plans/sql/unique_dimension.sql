WITH pairs AS (
  SELECT regexp_extract(heat_source, '^([^ \t\n\r\f\x0B]+)', 1) AS id, regexp_extract(heat_source, '(?s)^[^ \t\n\r\f\x0B]+[ \t\n\r\f\x0B]+(.*)$', 1) AS description, count(*) AS n
  FROM clean_incidents GROUP BY 1, 2
)
SELECT id, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, description) AS k FROM pairs
) WHERE k = 1
