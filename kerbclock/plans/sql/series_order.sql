-- The window of one service at one stop on one day.
PARTITION BY bus_stop_code, date, service_no, operator ORDER BY fetch_timestamp, source_file
