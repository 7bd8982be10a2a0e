-- The ping table as declared over the delivered text files.
SELECT id, sub_id, start_date_time, cell_id, location_id FROM location_pings
