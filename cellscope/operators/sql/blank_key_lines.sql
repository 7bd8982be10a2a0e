-- Feed lines whose eighth comma-separated field is missing, empty or only spaces.
WITH p AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM feed_lines)
SELECT file_name, line_no,
       CASE WHEN len(f) >= 8 THEN array_to_string(f[1:7], ',') || ',' || replace(f[8], ' ', '') ||
            CASE WHEN len(f) > 8 THEN ',' || array_to_string(f[9:], ',') ELSE '' END ELSE value END AS value
FROM p WHERE len(f) < 8 OR replace(f[8], ' ', '') = ''
