WITH listed AS (
    SELECT *, dense_rank() OVER (ORDER BY service_no, operator, direction) AS route,
        coalesce(bus_stop_code IS NOT NULL AND stop_sequence > 0, false) AS is_placed
    FROM bus_routes
), stops AS (
    SELECT route, stop_sequence, count(*) > 1 AS conflicts,
        min(distance_km) FILTER (isfinite(distance_km)) AS km,
        km < lag(km IGNORE NULLS) OVER (PARTITION BY route ORDER BY stop_sequence) AS runs_backward
    FROM (SELECT DISTINCT * FROM listed WHERE is_placed)
    GROUP BY route, stop_sequence
), routes AS (
    SELECT route, service_no, operator, direction, count(*) FILTER (NOT is_placed) AS unplaced_rows
    FROM listed
    GROUP BY ALL
)
SELECT service_no, operator, direction, count(stop_sequence) AS calls, unplaced_rows,
    coalesce(max(stop_sequence), 0) - calls AS missing_calls,
    count(*) FILTER (conflicts) AS conflicting_calls, count(*) FILTER (runs_backward) AS backward_calls,
    service_no IS NOT NULL AND operator IS NOT NULL AND direction IS NOT NULL
        AND unplaced_rows + missing_calls + conflicting_calls + backward_calls = 0 AS sound
FROM routes LEFT JOIN stops USING (route)
GROUP BY service_no, operator, direction, unplaced_rows
