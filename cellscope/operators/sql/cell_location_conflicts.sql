-- Cells seen at two or more location texts.
WITH p AS (SELECT DISTINCT id, cell_id, location_id FROM location_pings WHERE cell_id IS NOT NULL)
SELECT cell_id, COUNT(DISTINCT COALESCE(location_id, chr(0) || 'null'))::BIGINT AS locations, COUNT(*)::BIGINT AS pings
FROM p GROUP BY cell_id HAVING COUNT(DISTINCT COALESCE(location_id, chr(0) || 'null')) >= 2
