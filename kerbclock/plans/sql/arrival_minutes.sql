SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator, bus_rank,
       estimated_arrival_ts, eta::DOUBLE AS minutes_to_arrival, load_category
FROM (${typed_arrivals})
