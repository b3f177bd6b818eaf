SELECT date_trunc('month', incident_date)::DATE AS month, count(*)::BIGINT AS incidents
FROM clean_incidents WHERE incident_date IS NOT NULL GROUP BY 1
