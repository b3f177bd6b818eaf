WITH periods AS (
  SELECT 'all' AS grain, NULL::DATE AS period, * FROM clean_incidents
  UNION ALL SELECT 'year', date_trunc('year', incident_date)::DATE, * FROM clean_incidents WHERE incident_date IS NOT NULL
  UNION ALL SELECT 'month', date_trunc('month', incident_date)::DATE, * FROM clean_incidents WHERE incident_date IS NOT NULL
  UNION ALL SELECT 'week', date_trunc('week', incident_date)::DATE, * FROM clean_incidents WHERE incident_date IS NOT NULL
)
SELECT grain, period, neighborhood_district, primary_situation, count(*)::BIGINT AS total_incidents,
  count(DISTINCT id)::BIGINT AS unique_incidents, sum(estimated_property_loss)::BIGINT AS total_property_loss
FROM periods
GROUP BY GROUPING SETS (
  (grain, period, neighborhood_district, primary_situation), (grain, period, neighborhood_district),
  (grain, period, primary_situation), (grain, period)
)
