-- Places, visits, total minutes and top place per subscriber.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL), seq AS (SELECT *, floor(epoch(start_date_time))::BIGINT AS sec,
               LEAD(start_date_time) OVER w AS nxt, LAG(start_date_time) OVER w AS prv,
               LAG(location_id) OVER w AS prv_loc, ROW_NUMBER() OVER w AS rn
        FROM kept WINDOW w AS (PARTITION BY sub_id ORDER BY start_date_time, id)), st AS (SELECT *, COALESCE(nxt, (SELECT MAX(start_date_time) FROM kept)) AS leave_at,
               floor(epoch(COALESCE(nxt, (SELECT MAX(start_date_time) FROM kept))))::BIGINT - sec AS stay_seconds,
               CASE WHEN rn > 1 AND prv_loc IS DISTINCT FROM location_id THEN 1 ELSE 0 END AS chg FROM seq),
vis AS (SELECT *, SUM(chg) OVER (PARTITION BY sub_id ORDER BY start_date_time, id ROWS UNBOUNDED PRECEDING)::BIGINT AS visit FROM st),
visits AS (SELECT sub_id, visit, location_id, SUM(stay_seconds) AS seconds FROM vis GROUP BY ALL),
pl AS (SELECT sub_id, location_id, COUNT(*) AS visits, SUM(seconds) AS seconds FROM visits GROUP BY ALL),
top AS (SELECT sub_id, location_id AS top_location FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sub_id ORDER BY seconds DESC, location_id ASC NULLS LAST) AS r FROM pl) WHERE r = 1)
SELECT sub_id, COUNT(*)::BIGINT AS locations, SUM(visits)::BIGINT AS visits, SUM(seconds) / 60.0 AS total_minutes, ANY_VALUE(top_location) AS top_location
FROM pl JOIN top USING (sub_id) GROUP BY sub_id
