-- Extract lines in surplus over the feed, one row per surplus copy.
WITH l AS (SELECT list_name, value, COUNT(*) AS m FROM audit_lines WHERE starts_with(list_name, 'extract_') GROUP BY ALL),
k AS (SELECT value, COUNT(*) AS k FROM feed_lines GROUP BY value),
s AS (SELECT list_name, value, m - COALESCE(k, 0) AS extra FROM l LEFT JOIN k USING (value) WHERE m - COALESCE(k, 0) > 0)
SELECT list_name, value FROM s, range(extra) t(i)
