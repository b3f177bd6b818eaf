SELECT battalion, count(*)::BIGINT AS total_incidents, count(DISTINCT id)::BIGINT AS unique_incidents,
  sum(estimated_property_loss)::BIGINT AS total_property_loss, sum(estimated_contents_loss)::BIGINT AS total_contents_loss
FROM clean_incidents GROUP BY battalion
