SELECT id, export_date, primary_situation AS value, regexp_extract(primary_situation, '^([^ \t\n\r\f\x0B]+)', 1) AS code,
  regexp_extract(primary_situation, '(?s)^[^ \t\n\r\f\x0B]+[ \t\n\r\f\x0B]+(.*)$', 1) AS description
FROM incident_exports
