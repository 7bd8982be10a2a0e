-- Ping ids delivered more than once.
SELECT id, COUNT(*)::BIGINT AS copies FROM location_pings GROUP BY id HAVING COUNT(*) > 1
