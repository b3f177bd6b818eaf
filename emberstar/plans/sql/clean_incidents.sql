-- The cleaned fact, computed in plain SQL from the profile and rule tables:
-- exact repeats dropped, each profiled column scrubbed, case-folded, recoded by its first
-- matching rule (rule by rule, no lookup tables) and scrubbed again, losses floored at 0 and
-- string nulls filled with the unknown member.
WITH raw AS (
  SELECT row_number() OVER () AS _rid, *
  FROM (SELECT DISTINCT * FROM incident_exports)
), long AS (
  SELECT _rid, column_name, value
  FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
      primary_situation,
      mutual_aid,
      action_taken_primary,
      action_taken_secondary,
      action_taken_other,
      detector_alerted_occupants,
      property_use,
      area_of_fire_origin,
      ignition_cause,
      ignition_factor_primary,
      ignition_factor_secondary,
      heat_source,
      item_first_ignited,
      human_factors_associated_with_ignition,
      structure_type,
      structure_status,
      fire_spread,
      detectors_present,
      detector_type,
      detector_operation,
      detector_effectiveness,
      detector_failure_reason,
      automatic_extinguishing_system_present,
      automatic_extinguishing_sytem_type,
      automatic_extinguishing_sytem_perfomance,
      automatic_extinguishing_sytem_failure_reason,
      city
  ))
), before AS (
  SELECT l._rid, p.column_name, p.target_column, p.scrub_after,
    CASE WHEN p.upper_case THEN upper(s3) ELSE s3 END AS v
  FROM long l JOIN column_profiles p USING (column_name),
  LATERAL (SELECT CASE p.scrub_before[1] WHEN 'drop_dash' THEN replace(l.value, '-', '') WHEN 'drop_space_dash' THEN replace(l.value, ' -', '') WHEN 'squeeze_spaces' THEN replace(l.value, '  ', ' ') WHEN 'dot_comma' THEN replace(l.value, '.,', ',') ELSE l.value END AS s1),
  LATERAL (SELECT CASE p.scrub_before[2] WHEN 'drop_dash' THEN replace(s1, '-', '') WHEN 'drop_space_dash' THEN replace(s1, ' -', '') WHEN 'squeeze_spaces' THEN replace(s1, '  ', ' ') WHEN 'dot_comma' THEN replace(s1, '.,', ',') ELSE s1 END AS s2),
  LATERAL (SELECT CASE p.scrub_before[3] WHEN 'drop_dash' THEN replace(s2, '-', '') WHEN 'drop_space_dash' THEN replace(s2, ' -', '') WHEN 'squeeze_spaces' THEN replace(s2, '  ', ' ') WHEN 'dot_comma' THEN replace(s2, '.,', ',') ELSE s2 END AS s3)
), hits AS (
  SELECT b._rid, b.column_name, arg_min(r.label, r.rule_order) AS label
  FROM before b JOIN code_rules r
    ON r.column_name = b.column_name
   AND ((r.match_kind = 'prefix' AND starts_with(b.v, r.pattern))
     OR (r.match_kind = 'exact' AND b.v = r.pattern))
  GROUP BY b._rid, b.column_name
), recoded AS (
  SELECT b._rid, b.target_column, b.scrub_after, coalesce(h.label, b.v) AS v
  FROM before b LEFT JOIN hits h USING (_rid, column_name)
), after AS (
  SELECT _rid, target_column, a3 AS cleaned
  FROM recoded,
  LATERAL (SELECT CASE scrub_after[1] WHEN 'drop_dash' THEN replace(v, '-', '') WHEN 'drop_space_dash' THEN replace(v, ' -', '') WHEN 'squeeze_spaces' THEN replace(v, '  ', ' ') WHEN 'dot_comma' THEN replace(v, '.,', ',') ELSE v END AS a1),
  LATERAL (SELECT CASE scrub_after[2] WHEN 'drop_dash' THEN replace(a1, '-', '') WHEN 'drop_space_dash' THEN replace(a1, ' -', '') WHEN 'squeeze_spaces' THEN replace(a1, '  ', ' ') WHEN 'dot_comma' THEN replace(a1, '.,', ',') ELSE a1 END AS a2),
  LATERAL (SELECT CASE scrub_after[3] WHEN 'drop_dash' THEN replace(a2, '-', '') WHEN 'drop_space_dash' THEN replace(a2, ' -', '') WHEN 'squeeze_spaces' THEN replace(a2, '  ', ' ') WHEN 'dot_comma' THEN replace(a2, '.,', ',') ELSE a2 END AS a3)
), p AS (
  SELECT _rid,
    max(cleaned) FILTER (WHERE target_column = 'primary_situation') AS primary_situation,
    max(cleaned) FILTER (WHERE target_column = 'mutual_aid') AS mutual_aid,
    max(cleaned) FILTER (WHERE target_column = 'action_taken_primary') AS action_taken_primary,
    max(cleaned) FILTER (WHERE target_column = 'action_taken_secondary') AS action_taken_secondary,
    max(cleaned) FILTER (WHERE target_column = 'action_taken_other') AS action_taken_other,
    max(cleaned) FILTER (WHERE target_column = 'detector_alerted_occupants') AS detector_alerted_occupants,
    max(cleaned) FILTER (WHERE target_column = 'property_use') AS property_use,
    max(cleaned) FILTER (WHERE target_column = 'area_of_fire_origin') AS area_of_fire_origin,
    max(cleaned) FILTER (WHERE target_column = 'ignition_cause') AS ignition_cause,
    max(cleaned) FILTER (WHERE target_column = 'ignition_factor_primary') AS ignition_factor_primary,
    max(cleaned) FILTER (WHERE target_column = 'ignition_factor_secondary') AS ignition_factor_secondary,
    max(cleaned) FILTER (WHERE target_column = 'heat_source') AS heat_source,
    max(cleaned) FILTER (WHERE target_column = 'item_first_ignited') AS item_first_ignited,
    max(cleaned) FILTER (WHERE target_column = 'human_factors_associated_with_ignition') AS human_factors_associated_with_ignition,
    max(cleaned) FILTER (WHERE target_column = 'structure_type') AS structure_type,
    max(cleaned) FILTER (WHERE target_column = 'structure_status') AS structure_status,
    max(cleaned) FILTER (WHERE target_column = 'fire_spread') AS fire_spread,
    max(cleaned) FILTER (WHERE target_column = 'detectors_present') AS detectors_present,
    max(cleaned) FILTER (WHERE target_column = 'detector_type') AS detector_type,
    max(cleaned) FILTER (WHERE target_column = 'detector_operation') AS detector_operation,
    max(cleaned) FILTER (WHERE target_column = 'detector_effectiveness') AS detector_effectiveness,
    max(cleaned) FILTER (WHERE target_column = 'detector_failure_reason') AS detector_failure_reason,
    max(cleaned) FILTER (WHERE target_column = 'automatic_extinguishing_system_present') AS automatic_extinguishing_system_present,
    max(cleaned) FILTER (WHERE target_column = 'automatic_extinguishing_system_type') AS automatic_extinguishing_system_type,
    max(cleaned) FILTER (WHERE target_column = 'automatic_extinguishing_system_perfomance') AS automatic_extinguishing_system_perfomance,
    max(cleaned) FILTER (WHERE target_column = 'automatic_extinguishing_system_failure_reason') AS automatic_extinguishing_system_failure_reason,
    max(cleaned) FILTER (WHERE target_column = 'city') AS city
  FROM after GROUP BY _rid
)
SELECT
  r.id AS id,
  coalesce(r.call_number, 'U Undetermined') AS call_number,
  r.incident_date AS incident_date,
  r.alarm_dttm AS alarm_dttm,
  coalesce(r.address, 'U Undetermined') AS address,
  r.number_of_alarms AS number_of_alarms,
  coalesce(r.battalion, 'U Undetermined') AS battalion,
  coalesce(r.neighborhood_district, 'U Undetermined') AS neighborhood_district,
  coalesce(p.city, 'U Undetermined') AS city,
  coalesce(r.first_unit_on_scene, 'U Undetermined') AS first_unit_on_scene,
  CASE WHEN r.estimated_property_loss IS NULL OR r.estimated_property_loss < 0 THEN 0 ELSE r.estimated_property_loss END AS estimated_property_loss,
  CASE WHEN r.estimated_contents_loss IS NULL OR r.estimated_contents_loss < 0 THEN 0 ELSE r.estimated_contents_loss END AS estimated_contents_loss,
  r.civilian_injuries AS civilian_injuries,
  r.fire_injuries AS fire_injuries,
  coalesce(r.point, 'U Undetermined') AS point,
  coalesce(p.primary_situation, 'U Undetermined') AS primary_situation,
  coalesce(p.mutual_aid, 'U Undetermined') AS mutual_aid,
  coalesce(p.action_taken_primary, 'U Undetermined') AS action_taken_primary,
  coalesce(p.action_taken_secondary, 'U Undetermined') AS action_taken_secondary,
  coalesce(p.action_taken_other, 'U Undetermined') AS action_taken_other,
  coalesce(p.detector_alerted_occupants, 'U Undetermined') AS detector_alerted_occupants,
  coalesce(p.property_use, 'U Undetermined') AS property_use,
  coalesce(p.area_of_fire_origin, 'U Undetermined') AS area_of_fire_origin,
  coalesce(p.ignition_cause, 'U Undetermined') AS ignition_cause,
  coalesce(p.ignition_factor_primary, 'U Undetermined') AS ignition_factor_primary,
  coalesce(p.ignition_factor_secondary, 'U Undetermined') AS ignition_factor_secondary,
  coalesce(p.heat_source, 'U Undetermined') AS heat_source,
  coalesce(p.item_first_ignited, 'U Undetermined') AS item_first_ignited,
  coalesce(p.human_factors_associated_with_ignition, 'U Undetermined') AS human_factors_associated_with_ignition,
  coalesce(p.structure_type, 'U Undetermined') AS structure_type,
  coalesce(p.structure_status, 'U Undetermined') AS structure_status,
  coalesce(p.fire_spread, 'U Undetermined') AS fire_spread,
  coalesce(p.detectors_present, 'U Undetermined') AS detectors_present,
  coalesce(p.detector_type, 'U Undetermined') AS detector_type,
  coalesce(p.detector_operation, 'U Undetermined') AS detector_operation,
  coalesce(p.detector_effectiveness, 'U Undetermined') AS detector_effectiveness,
  coalesce(p.detector_failure_reason, 'U Undetermined') AS detector_failure_reason,
  coalesce(p.automatic_extinguishing_system_present, 'U Undetermined') AS automatic_extinguishing_system_present,
  coalesce(r.automatic_extinguishing_sytem_type, 'U Undetermined') AS automatic_extinguishing_sytem_type,
  coalesce(r.automatic_extinguishing_sytem_perfomance, 'U Undetermined') AS automatic_extinguishing_sytem_perfomance,
  coalesce(r.automatic_extinguishing_sytem_failure_reason, 'U Undetermined') AS automatic_extinguishing_sytem_failure_reason,
  r.export_date AS export_date,
  r.exported_at AS exported_at,
  coalesce(p.automatic_extinguishing_system_type, 'U Undetermined') AS automatic_extinguishing_system_type,
  coalesce(p.automatic_extinguishing_system_perfomance, 'U Undetermined') AS automatic_extinguishing_system_perfomance,
  coalesce(p.automatic_extinguishing_system_failure_reason, 'U Undetermined') AS automatic_extinguishing_system_failure_reason
FROM raw r JOIN p USING (_rid)
