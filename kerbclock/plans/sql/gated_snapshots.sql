-- Every snapshot, and whether it was polled inside its stop's window.
SELECT polled.*, coalesce(fetched_at BETWEEN fetched_at::DATE + to_minutes(opens)
                          AND fetched_at::DATE + to_minutes(closes), false) AS in_service
FROM (${snapshots}) AS polled
LEFT JOIN (${stop_hours}) ON stop = bus_stop_code AND day_type = ${day_type}
