SELECT city, count(*)::BIGINT AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM clean_incidents GROUP BY city
