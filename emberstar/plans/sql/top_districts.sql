SELECT (row_number() OVER (ORDER BY count(*) DESC, neighborhood_district))::INT AS rank,
  neighborhood_district, count(*)::BIGINT AS incidents
FROM clean_incidents GROUP BY neighborhood_district
ORDER BY rank LIMIT 10
