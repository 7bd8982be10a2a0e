-- Every ping once, as delivered.
SELECT DISTINCT id, sub_id, start_date_time, cell_id, location_id FROM location_pings
