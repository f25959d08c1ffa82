-- One record per stop, poll, service, operator and rank.
SELECT bus_stop_code, left(fetch_timestamp, 10) AS date, fetch_timestamp, source_file,
       service_no, operator, bus_rank, estimated_arrival_str, load, monitored, latitude, longitude
FROM (${timed_arrivals})
WHERE bus_rank IN (1, 2, 3)
QUALIFY row_number() OVER (
    PARTITION BY bus_stop_code, fetch_timestamp, service_no, operator, bus_rank
    ORDER BY source_file, estimated_arrival_str, load NULLS LAST, monitored NULLS LAST,
             latitude NULLS LAST, longitude NULLS LAST) = 1
