-- Busiest clock hour per location.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL),
h AS (SELECT location_id, hour(start_date_time) AS hour, COUNT(*) AS n FROM kept GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY n DESC, hour) AS rk, SUM(n) OVER (PARTITION BY location_id) AS total FROM h)
SELECT location_id, hour AS peak_hour, n::BIGINT AS peak_pings, total::BIGINT AS pings FROM r WHERE rk = 1
