-- Same-location run labels in global id order.
WITH kept AS (SELECT DISTINCT id, sub_id, start_date_time, location_id FROM location_pings WHERE sub_id IS NOT NULL AND start_date_time IS NOT NULL), runs AS (SELECT id, (ROW_NUMBER() OVER (ORDER BY id) - ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY id))::BIGINT AS group_id FROM kept)
SELECT id, sub_id, location_id, group_id FROM kept JOIN runs USING (id)
