SELECT * FROM incident_exports
