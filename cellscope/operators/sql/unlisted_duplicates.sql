-- Repeated feed lines that each duplicate list does not name.
WITH d AS (SELECT value FROM feed_lines GROUP BY value HAVING COUNT(*) > 1),
n AS (SELECT DISTINCT list_name FROM audit_lines WHERE starts_with(list_name, 'dup_list_'))
SELECT n.list_name, d.value FROM d, n
WHERE NOT EXISTS (SELECT 1 FROM audit_lines a WHERE a.list_name = n.list_name AND a.value = d.value)
