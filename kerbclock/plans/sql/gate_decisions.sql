SELECT run_id, bus_stop_code, started_at, coalesce(route_rows, 0) AS route_rows,
    date + to_minutes(opens) AS window_start, date + to_minutes(closes) AS window_end,
    CASE WHEN opens IS NULL THEN 'no_window'
         WHEN started_at BETWEEN window_start AND window_end THEN 'run'
         ELSE 'outside' END AS decision
FROM (SELECT *, started_at::DATE AS date FROM poll_runs)
LEFT JOIN (${stop_hours}) ON stop = bus_stop_code AND day_type = ${day_type}
