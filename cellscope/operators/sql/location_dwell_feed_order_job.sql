-- Dwell with visits labelled in global id order.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL), seq AS (SELECT *, floor(epoch(start_date_time))::BIGINT AS sec,
               LEAD(start_date_time) OVER w AS nxt, LAG(start_date_time) OVER w AS prv,
               LAG(location_id) OVER w AS prv_loc, ROW_NUMBER() OVER w AS rn
        FROM kept WINDOW w AS (PARTITION BY sub_id ORDER BY start_date_time, id)), st AS (SELECT *, COALESCE(nxt, TIMESTAMP '2026-03-31 00:00:00') AS leave_at,
               floor(epoch(COALESCE(nxt, TIMESTAMP '2026-03-31 00:00:00')))::BIGINT - sec AS stay_seconds,
               CASE WHEN rn > 1 AND prv_loc IS DISTINCT FROM location_id THEN 1 ELSE 0 END AS chg FROM seq),
vis AS (SELECT *, SUM(chg) OVER (PARTITION BY sub_id ORDER BY start_date_time, id ROWS UNBOUNDED PRECEDING)::BIGINT AS visit FROM st),
visits AS (SELECT sub_id, visit, location_id, SUM(stay_seconds) AS seconds FROM vis GROUP BY ALL), runs AS (SELECT id, (ROW_NUMBER() OVER (ORDER BY id) - ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY id))::BIGINT AS group_id FROM kept),
fv AS (SELECT sub_id, location_id, group_id, SUM(stay_seconds) AS seconds FROM st JOIN runs USING (id) GROUP BY ALL)
SELECT sub_id, location_id, SUM(seconds) / 60.0 AS total_duration, MAX(seconds) / 60.0 AS max_consecutive_duration,
       MIN(seconds) / 60.0 AS min_consecutive_duration
FROM fv GROUP BY sub_id, location_id ORDER BY sub_id, location_id NULLS FIRST
