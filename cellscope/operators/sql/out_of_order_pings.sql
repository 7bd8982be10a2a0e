-- Pings earlier than a ping of the same subscriber with a smaller id.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL),
m AS (SELECT *, MAX(start_date_time) OVER (PARTITION BY sub_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM kept)
SELECT id, sub_id, start_date_time, latest_before FROM m WHERE start_date_time < latest_before
