SELECT * FROM clean_incidents WHERE export_date = DATE '2025-04-29'
