-- Export files parsed line by line in plain SQL: a line (one trailing carriage return dropped)
-- is valid when it splits into exactly 41 CSV fields and its integer, date and time fields parse.
WITH header AS (
  SELECT file_name,
    list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"|[^,"]*))', 1),
      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f = '' THEN NULL ELSE f END) AS names
  FROM export_lines WHERE line_number = 1
), body AS (
  SELECT file_name, line_number, line,
    CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS l
  FROM export_lines WHERE line_number > 1
), split AS (
  SELECT b.file_name, b.line_number, b.line,
    regexp_full_match(b.l, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){40}') AND len(h.names) = 41
      AND len(list_distinct(h.names)) = 41 AS shaped,
    list_transform(regexp_extract_all(',' || b.l, ',((?:"(?:[^"]|"")*"|[^,"]*))', 1),
      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f = '' THEN NULL ELSE f END) AS v,
    h.names
  FROM body b LEFT JOIN header h USING (file_name)
), texts AS (
  SELECT file_name, line_number, line, coalesce(shaped, false) AS shaped,
    v[list_position(h.names, 'id')] AS id,
    v[list_position(h.names, 'call_number')] AS call_number,
    v[list_position(h.names, 'incident_date')] AS incident_date,
    v[list_position(h.names, 'alarm_dttm')] AS alarm_dttm,
    v[list_position(h.names, 'address')] AS address,
    v[list_position(h.names, 'number_of_alarms')] AS number_of_alarms,
    v[list_position(h.names, 'battalion')] AS battalion,
    v[list_position(h.names, 'neighborhood_district')] AS neighborhood_district,
    v[list_position(h.names, 'city')] AS city,
    v[list_position(h.names, 'first_unit_on_scene')] AS first_unit_on_scene,
    v[list_position(h.names, 'estimated_property_loss')] AS estimated_property_loss,
    v[list_position(h.names, 'estimated_contents_loss')] AS estimated_contents_loss,
    v[list_position(h.names, 'civilian_injuries')] AS civilian_injuries,
    v[list_position(h.names, 'fire_injuries')] AS fire_injuries,
    v[list_position(h.names, 'point')] AS point,
    v[list_position(h.names, 'primary_situation')] AS primary_situation,
    v[list_position(h.names, 'mutual_aid')] AS mutual_aid,
    v[list_position(h.names, 'action_taken_primary')] AS action_taken_primary,
    v[list_position(h.names, 'action_taken_secondary')] AS action_taken_secondary,
    v[list_position(h.names, 'action_taken_other')] AS action_taken_other,
    v[list_position(h.names, 'detector_alerted_occupants')] AS detector_alerted_occupants,
    v[list_position(h.names, 'property_use')] AS property_use,
    v[list_position(h.names, 'area_of_fire_origin')] AS area_of_fire_origin,
    v[list_position(h.names, 'ignition_cause')] AS ignition_cause,
    v[list_position(h.names, 'ignition_factor_primary')] AS ignition_factor_primary,
    v[list_position(h.names, 'ignition_factor_secondary')] AS ignition_factor_secondary,
    v[list_position(h.names, 'heat_source')] AS heat_source,
    v[list_position(h.names, 'item_first_ignited')] AS item_first_ignited,
    v[list_position(h.names, 'human_factors_associated_with_ignition')] AS human_factors_associated_with_ignition,
    v[list_position(h.names, 'structure_type')] AS structure_type,
    v[list_position(h.names, 'structure_status')] AS structure_status,
    v[list_position(h.names, 'fire_spread')] AS fire_spread,
    v[list_position(h.names, 'detectors_present')] AS detectors_present,
    v[list_position(h.names, 'detector_type')] AS detector_type,
    v[list_position(h.names, 'detector_operation')] AS detector_operation,
    v[list_position(h.names, 'detector_effectiveness')] AS detector_effectiveness,
    v[list_position(h.names, 'detector_failure_reason')] AS detector_failure_reason,
    v[list_position(h.names, 'automatic_extinguishing_system_present')] AS automatic_extinguishing_system_present,
    v[list_position(h.names, 'automatic_extinguishing_sytem_type')] AS automatic_extinguishing_sytem_type,
    v[list_position(h.names, 'automatic_extinguishing_sytem_perfomance')] AS automatic_extinguishing_sytem_perfomance,
    v[list_position(h.names, 'automatic_extinguishing_sytem_failure_reason')] AS automatic_extinguishing_sytem_failure_reason
  FROM split h
), checked AS (
  SELECT *,
    CASE
      WHEN NOT shaped THEN 'field_count'
      WHEN (id IS NOT NULL AND (NOT regexp_full_match(id, '-?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL)) OR (number_of_alarms IS NOT NULL AND (NOT regexp_full_match(number_of_alarms, '-?[0-9]+') OR TRY_CAST(number_of_alarms AS INTEGER) IS NULL)) OR (estimated_property_loss IS NOT NULL AND (NOT regexp_full_match(estimated_property_loss, '-?[0-9]+') OR TRY_CAST(estimated_property_loss AS BIGINT) IS NULL)) OR (estimated_contents_loss IS NOT NULL AND (NOT regexp_full_match(estimated_contents_loss, '-?[0-9]+') OR TRY_CAST(estimated_contents_loss AS BIGINT) IS NULL)) OR (civilian_injuries IS NOT NULL AND (NOT regexp_full_match(civilian_injuries, '-?[0-9]+') OR TRY_CAST(civilian_injuries AS INTEGER) IS NULL)) OR (fire_injuries IS NOT NULL AND (NOT regexp_full_match(fire_injuries, '-?[0-9]+') OR TRY_CAST(fire_injuries AS INTEGER) IS NULL)) THEN 'bad_number'
      WHEN incident_date IS NOT NULL AND (NOT regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') OR try_strptime(incident_date, '%Y/%m/%d') IS NULL) THEN 'bad_date'
      WHEN alarm_dttm IS NOT NULL AND (NOT regexp_full_match(alarm_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') OR try_strptime(alarm_dttm, '%Y/%m/%d %I:%M:%S %p') IS NULL) THEN 'bad_timestamp'
    END AS reason
  FROM texts
)
SELECT
  TRY_CAST(id AS BIGINT) AS id,
  call_number,
  CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) AS incident_date,
  try_strptime(alarm_dttm, '%Y/%m/%d %I:%M:%S %p') AS alarm_dttm,
  address,
  TRY_CAST(number_of_alarms AS INTEGER) AS number_of_alarms,
  battalion,
  neighborhood_district,
  city,
  first_unit_on_scene,
  TRY_CAST(estimated_property_loss AS BIGINT) AS estimated_property_loss,
  TRY_CAST(estimated_contents_loss AS BIGINT) AS estimated_contents_loss,
  TRY_CAST(civilian_injuries AS INTEGER) AS civilian_injuries,
  TRY_CAST(fire_injuries AS INTEGER) AS fire_injuries,
  point,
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
  CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS export_date,
  file_name, line_number
FROM checked WHERE reason IS NULL
