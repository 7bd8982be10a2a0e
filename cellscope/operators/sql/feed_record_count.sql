-- Number of feed lines.
SELECT COUNT(*)::BIGINT AS lines FROM feed_lines
