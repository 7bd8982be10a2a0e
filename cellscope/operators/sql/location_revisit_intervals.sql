-- Minutes between leaving a location and returning to it, per subscriber and location.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL), seq AS (SELECT *, floor(epoch(start_date_time))::BIGINT AS sec,
               LEAD(start_date_time) OVER w AS nxt, LAG(start_date_time) OVER w AS prv,
               LAG(location_id) OVER w AS prv_loc, ROW_NUMBER() OVER w AS rn
        FROM kept WINDOW w AS (PARTITION BY sub_id ORDER BY start_date_time, id)), st AS (SELECT *, COALESCE(nxt, (SELECT MAX(start_date_time) FROM kept)) AS leave_at,
               floor(epoch(COALESCE(nxt, (SELECT MAX(start_date_time) FROM kept))))::BIGINT - sec AS stay_seconds,
               CASE WHEN rn > 1 AND prv_loc IS DISTINCT FROM location_id THEN 1 ELSE 0 END AS chg FROM seq),
vis AS (SELECT *, SUM(chg) OVER (PARTITION BY sub_id ORDER BY start_date_time, id ROWS UNBOUNDED PRECEDING)::BIGINT AS visit FROM st),
visits AS (SELECT sub_id, visit, location_id, SUM(stay_seconds) AS seconds FROM vis GROUP BY ALL),
v AS (SELECT sub_id, visit, location_id, MIN(sec) AS s, MAX(sec + stay_seconds) AS e FROM vis GROUP BY ALL),
g AS (SELECT sub_id, location_id, s - LAG(e) OVER (PARTITION BY sub_id, location_id ORDER BY s, visit) AS gap FROM v)
SELECT sub_id, location_id, COUNT(*)::BIGINT AS returns, MIN(gap) / 60.0 AS min_minutes, AVG(gap / 60.0) AS mean_minutes,
       MAX(gap) / 60.0 AS max_minutes
FROM g WHERE gap IS NOT NULL GROUP BY ALL
