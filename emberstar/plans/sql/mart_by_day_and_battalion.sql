SELECT incident_date, battalion, count(*)::BIGINT AS total_incidents,
  sum(estimated_property_loss)::BIGINT AS total_property_loss
FROM clean_incidents GROUP BY incident_date, battalion
