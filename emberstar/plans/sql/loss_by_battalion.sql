SELECT battalion, sum(estimated_property_loss)::BIGINT AS total_property_loss
FROM clean_incidents GROUP BY battalion
