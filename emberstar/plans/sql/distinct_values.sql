SELECT DISTINCT 'battalion' AS column_name, battalion AS value FROM incident_exports
UNION
SELECT DISTINCT 'neighborhood_district', neighborhood_district FROM incident_exports
