SELECT first_unit_on_scene AS value, count(*)::BIGINT AS count FROM incident_exports GROUP BY 1
