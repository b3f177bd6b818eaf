SELECT DISTINCT * FROM incident_exports
