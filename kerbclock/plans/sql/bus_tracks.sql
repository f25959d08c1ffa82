SELECT bus_stop_code, date, service_no, operator, stretch_no, bus_no, count(*) AS sightings,
    min(fetch_timestamp) AS first_seen, max(fetch_timestamp) AS last_seen,
    arg_min(due, poll_no) AS first_estimate, arg_max(due, poll_no) AS last_estimate,
    date_diff('second', first_estimate, last_estimate) AS slip_seconds,
    arg_max(bus_rank = 1 AND eta <= 2, poll_no) AS arrived
FROM (${sightings})
GROUP BY bus_stop_code, date, service_no, operator, stretch_no, bus_no
