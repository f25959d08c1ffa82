SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator, stretch_no,
       prev.due1 AS departed_at, prev.load1 AS load_category
FROM (${stretches})
WHERE departed = 1
