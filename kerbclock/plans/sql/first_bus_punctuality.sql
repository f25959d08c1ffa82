WITH scheduled AS (
    SELECT *, fetched_at::DATE + to_minutes(first_minute) AS scheduled_first,
        bus_rank = 1 AND eta IS NOT NULL
        AND fetched_at BETWEEN scheduled_first - INTERVAL 5 MINUTE AND scheduled_first AS announces
    FROM (${typed_arrivals})
    JOIN (${route_service_hours}) USING (bus_stop_code, service_no, operator)
    WHERE first_minute IS NOT NULL AND day_type = ${day_type}
)
SELECT bus_stop_code, date, service_no, operator, scheduled_first,
    min(fetch_timestamp) FILTER (announces) AS fetch_timestamp,
    arg_min(estimated_arrival_ts, fetched_at) FILTER (announces) AS estimated_first,
    date_diff('second', scheduled_first, estimated_first) AS deviation_seconds
FROM scheduled
GROUP BY bus_stop_code, date, service_no, operator, scheduled_first
