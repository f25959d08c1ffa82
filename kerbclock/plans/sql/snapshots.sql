-- One row per poll, file and service, with everything known of its three buses.
SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator, fetched_at,
    any_value(eta) FILTER (bus_rank = 1) AS eta1,
    any_value(eta) FILTER (bus_rank = 2) AS eta2,
    any_value(eta) FILTER (bus_rank = 3) AS eta3,
    any_value(load_category) FILTER (bus_rank = 1) AS load1,
    any_value(load_category) FILTER (bus_rank = 2) AS load2,
    any_value(load_category) FILTER (bus_rank = 3) AS load3,
    any_value(estimated_arrival_ts) FILTER (bus_rank = 1) AS due1,
    any_value(estimated_arrival_ts) FILTER (bus_rank = 2) AS due2,
    any_value(estimated_arrival_ts) FILTER (bus_rank = 3) AS due3,
    any_value(place) FILTER (bus_rank = 1) AS place1,
    any_value(place) FILTER (bus_rank = 2) AS place2
FROM (${typed_arrivals})
GROUP BY ALL
