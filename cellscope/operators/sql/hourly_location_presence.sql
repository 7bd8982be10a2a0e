-- Pings and distinct subscribers per location and hour.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL)
SELECT location_id, date_trunc('hour', start_date_time) AS hour, COUNT(*)::BIGINT AS pings, COUNT(DISTINCT sub_id)::BIGINT AS subscribers FROM kept GROUP BY ALL
