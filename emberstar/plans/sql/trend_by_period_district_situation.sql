SELECT date_trunc('month', incident_date)::DATE AS period, neighborhood_district, primary_situation,
  count(*)::BIGINT AS incidents
FROM clean_incidents WHERE incident_date IS NOT NULL GROUP BY 1, 2, 3
