-- Latest ping time in the table.
SELECT MAX(start_date_time) AS latest FROM location_pings
