WITH pts AS (
  SELECT regexp_extract(point, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1) AS lon,
         regexp_extract(point, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2) AS lat
  FROM clean_incidents
)
SELECT floor(CAST(lon AS DECIMAL(38, 18)) * 100)::BIGINT AS cell_x,
       floor(CAST(lat AS DECIMAL(38, 18)) * 100)::BIGINT AS cell_y,
       count(*)::BIGINT AS incidents
FROM pts WHERE lon <> '' AND lat <> '' GROUP BY 1, 2
