SELECT coalesce(sum(civilian_injuries), 0)::BIGINT AS civilian_injuries,
  count(*) FILTER (WHERE fire_injuries > 0)::BIGINT AS incidents_with_fire_injuries,
  count(*)::BIGINT AS total_incidents
FROM clean_incidents
