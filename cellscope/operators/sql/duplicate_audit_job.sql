-- Per duplicate list: repeated feed lines and how many the list lacks.
WITH d AS (SELECT value FROM feed_lines GROUP BY value HAVING COUNT(*) > 1),
n AS (SELECT DISTINCT list_name FROM audit_lines WHERE starts_with(list_name, 'dup_list_'))
SELECT n.list_name, (SELECT COUNT(*) FROM d)::BIGINT AS duplicate_lines,
       (SELECT COUNT(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM audit_lines a WHERE a.list_name = n.list_name AND a.value = d.value))::BIGINT AS unlisted
FROM n
