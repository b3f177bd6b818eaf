WITH long AS (
  SELECT DISTINCT column_name, value
  FROM (SELECT primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, fire_spread, detectors_present, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_perfomance, automatic_extinguishing_system_failure_reason FROM clean_incidents)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, fire_spread, detectors_present, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_perfomance, automatic_extinguishing_system_failure_reason))
)
SELECT column_name || '_dimension' AS dimension, regexp_extract(value, '^([^ \t\n\r\f\x0B]+)', 1) AS id, regexp_extract(value, '(?s)^[^ \t\n\r\f\x0B]+[ \t\n\r\f\x0B]+(.*)$', 1) AS description
FROM long
