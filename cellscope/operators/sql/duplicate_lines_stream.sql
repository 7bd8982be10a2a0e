-- Once every row has landed: the rows of the batch job (duplicate_lines).
SELECT value, COUNT(*)::BIGINT AS copies FROM feed_lines GROUP BY value HAVING COUNT(*) > 1
