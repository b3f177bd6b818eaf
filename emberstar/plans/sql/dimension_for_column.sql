SELECT regexp_extract(v, '^([^ \t\n\r\f\x0B]+)', 1) AS id, regexp_extract(v, '(?s)^[^ \t\n\r\f\x0B]+[ \t\n\r\f\x0B]+(.*)$', 1) AS description
FROM (SELECT DISTINCT heat_source AS v FROM clean_incidents)
