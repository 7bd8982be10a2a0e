-- List entries that are not repeated feed lines, with multiplicity.
WITH d AS (SELECT value, 1 AS dup FROM feed_lines GROUP BY value HAVING COUNT(*) > 1),
l AS (SELECT list_name, value, COUNT(*) AS m FROM audit_lines WHERE starts_with(list_name, 'dup_list_') GROUP BY ALL),
s AS (SELECT list_name, value, m - COALESCE(dup, 0) AS extra FROM l LEFT JOIN d USING (value))
SELECT list_name, value FROM s, range(extra) t(i) WHERE extra > 0
