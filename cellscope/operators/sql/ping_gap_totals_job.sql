-- Gap minutes per subscriber and location of the later ping, over the sorted log.
WITH pl AS (SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS v FROM ping_log_lines),
pp AS (SELECT *, string_split(v, ',') AS p FROM pl),
pc AS (SELECT *,
         CASE WHEN regexp_full_match(v, '[ \t\n\v\f\r]*') THEN 'blank'
              WHEN len(p) = 4 AND regexp_full_match(p[2], '[0-9]{4} [0-9]{2} [0-9]{2} [0-9]{2} [0-5][0-9] [0-5][0-9]')
                   AND try_strptime(p[2], '%Y %m %d %H %M %S') IS NOT NULL
                   AND (p[3] = '' OR (regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
              THEN 'good' ELSE 'reject' END AS kind
       FROM pp),
good AS (SELECT file_name, line_no, NULLIF(p[1], '') AS sub_id, try_strptime(p[2], '%Y %m %d %H %M %S') AS start_date_time,
                TRY_CAST(NULLIF(p[3], '') AS INTEGER) AS cell_id, NULLIF(p[4], '') AS location_id FROM pc WHERE kind = 'good'),
g AS (SELECT sub_id, location_id, floor(epoch(start_date_time))::BIGINT
             - floor(epoch(LAG(start_date_time) OVER (PARTITION BY sub_id ORDER BY start_date_time NULLS FIRST, cell_id NULLS FIRST, location_id NULLS FIRST)))::BIGINT AS gap
      FROM good WHERE sub_id IS NOT NULL)
SELECT sub_id, location_id, SUM(gap) / 60.0 AS minutes FROM g WHERE gap IS NOT NULL GROUP BY ALL
