-- Moves between consecutive visits.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL), seq AS (SELECT *, floor(epoch(start_date_time))::BIGINT AS sec,
               LEAD(start_date_time) OVER w AS nxt, LAG(start_date_time) OVER w AS prv,
               LAG(location_id) OVER w AS prv_loc, ROW_NUMBER() OVER w AS rn
        FROM kept WINDOW w AS (PARTITION BY sub_id ORDER BY start_date_time, id))
SELECT prv_loc AS from_location, location_id AS to_location, COUNT(*)::BIGINT AS moves, COUNT(DISTINCT sub_id)::BIGINT AS subscribers
FROM seq WHERE rn > 1 AND prv_loc IS DISTINCT FROM location_id GROUP BY ALL
