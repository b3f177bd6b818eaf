SELECT id, export_date,
  CASE WHEN estimated_property_loss IS NULL OR estimated_property_loss < 0 THEN 0 ELSE estimated_property_loss END AS estimated_property_loss,
  CASE WHEN estimated_contents_loss IS NULL OR estimated_contents_loss < 0 THEN 0 ELSE estimated_contents_loss END AS estimated_contents_loss
FROM incident_exports
