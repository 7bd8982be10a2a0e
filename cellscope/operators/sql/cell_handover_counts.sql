-- Handovers between consecutive cells of a subscriber.
WITH k AS (SELECT DISTINCT id, sub_id, start_date_time, cell_id FROM location_pings
           WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL),
s AS (SELECT *, LAG(cell_id) OVER w AS prev_cell, ROW_NUMBER() OVER w AS rn
      FROM k WINDOW w AS (PARTITION BY sub_id ORDER BY start_date_time, id))
SELECT prev_cell AS from_cell, cell_id AS to_cell, COUNT(*)::BIGINT AS handovers, COUNT(DISTINCT sub_id)::BIGINT AS subscribers
FROM s WHERE rn > 1 AND prev_cell IS DISTINCT FROM cell_id GROUP BY ALL
