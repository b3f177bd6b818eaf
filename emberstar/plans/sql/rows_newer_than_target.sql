WITH target AS (SELECT max(incident_date) AS m FROM clean_incidents WHERE export_date < DATE '2025-04-29')
SELECT c.* FROM clean_incidents c, target t
WHERE c.export_date = DATE '2025-04-29' AND (t.m IS NULL OR c.incident_date > t.m)
