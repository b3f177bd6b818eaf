SELECT * FROM incident_exports WHERE export_date = DATE '2025-04-29'
