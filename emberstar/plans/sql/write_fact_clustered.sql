SELECT * FROM clean_incidents
