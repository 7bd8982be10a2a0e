-- Pairs of subscribers together at a location in a clock hour, per location and day.
WITH h AS (SELECT DISTINCT location_id, sub_id, date_trunc('hour', start_date_time) AS hour FROM location_pings
           WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL AND location_id IS NOT NULL)
SELECT a.location_id, CAST(a.hour AS DATE) AS day, COUNT(DISTINCT (a.sub_id, b.sub_id)) AS pairs, COUNT(*) AS pair_hours
FROM h a JOIN h b ON a.location_id = b.location_id AND a.hour = b.hour AND a.sub_id < b.sub_id
GROUP BY ALL
