-- Feed lines occurring twice or more, with their counts.
SELECT value, COUNT(*)::BIGINT AS copies FROM feed_lines GROUP BY value HAVING COUNT(*) > 1
