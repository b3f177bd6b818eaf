SELECT * FROM clean_incidents WHERE incident_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
