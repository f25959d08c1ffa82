-- By brute force: each poll is paired with every service due at it.
WITH seen AS (
    SELECT DISTINCT bus_stop_code, date, fetch_timestamp, fetched_at, service_no, operator
    FROM (${typed_arrivals})
), due AS (
    SELECT bus_stop_code, date, fetch_timestamp, service_no, operator
    FROM (SELECT DISTINCT bus_stop_code, date, fetch_timestamp, fetched_at FROM seen)
    JOIN (${route_service_hours}) USING (bus_stop_code)
    WHERE service_no IS NOT NULL AND day_type = ${day_type}
      AND hour(fetched_at) * 60 + minute(fetched_at) BETWEEN first_minute AND last_minute
)
SELECT due.bus_stop_code, due.date, due.service_no, due.operator, count(*) AS due_polls,
    count(*) FILTER (seen.date IS NULL) AS missing_polls,
    min(due.fetch_timestamp) FILTER (seen.date IS NULL) AS first_missing
FROM due
LEFT JOIN seen ON seen.bus_stop_code = due.bus_stop_code AND seen.fetch_timestamp = due.fetch_timestamp
    AND seen.service_no = due.service_no AND seen.operator IS NOT DISTINCT FROM due.operator
GROUP BY due.bus_stop_code, due.date, due.service_no, due.operator
