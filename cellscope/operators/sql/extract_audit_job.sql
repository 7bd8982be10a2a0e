-- Per extract list: line counts, surplus lines and blank-key lines.
WITH l AS (SELECT list_name, value, COUNT(*) AS m FROM audit_lines WHERE starts_with(list_name, 'extract_') GROUP BY ALL),
k AS (SELECT value, COUNT(*) AS k FROM feed_lines GROUP BY value),
sur AS (SELECT list_name, SUM(GREATEST(m - COALESCE(k, 0), 0)) AS extra FROM l LEFT JOIN k USING (value) GROUP BY list_name),
per AS (SELECT list_name, COUNT(*) AS sample_lines, COUNT(*) FILTER (WHERE (len(string_split(value, ',')) < 8 OR replace(string_split(value, ',')[8], ' ', '') = '')) AS sample_blank_keys
        FROM audit_lines WHERE starts_with(list_name, 'extract_') GROUP BY list_name)
SELECT per.list_name, (SELECT COUNT(*) FROM feed_lines)::BIGINT AS source_lines, sample_lines::BIGINT AS sample_lines,
       COALESCE(sur.extra, 0)::BIGINT AS sample_not_in_source, sample_blank_keys::BIGINT AS sample_blank_keys,
       (SELECT COUNT(*) FROM feed_lines WHERE (len(string_split(value, ',')) < 8 OR replace(string_split(value, ',')[8], ' ', '') = ''))::BIGINT AS source_blank_keys
FROM per LEFT JOIN sur USING (list_name)
