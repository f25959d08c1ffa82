-- Within one set of values, consecutive pulls have a constant difference of pull and row number.
WITH pulls AS (
    SELECT district, pulled_at, row_number() OVER timeline AS pull_no,
           lead(pulled_at) OVER timeline AS next_pull
    FROM (${route_pull_audit})
    WHERE is_complete
    WINDOW timeline AS (PARTITION BY district ORDER BY pulled_at)
), entries AS (
    SELECT * FROM (${pulled_routes}) JOIN pulls USING (district, pulled_at)
    QUALIFY row_number() OVER (PARTITION BY district, pulled_at, service_no, operator, direction,
                               stop_sequence ORDER BY list_position) = 1
), runs AS (
    SELECT *, pull_no - row_number() OVER (
        PARTITION BY district, service_no, operator, direction, stop_sequence, bus_stop_code,
            distance_km, wd_first_bus, wd_last_bus, sat_first_bus, sat_last_bus,
            sun_first_bus, sun_last_bus
        ORDER BY pull_no) AS run_no
    FROM entries
)
SELECT * EXCLUDE (run_no) FROM (
    SELECT run_no, district, service_no, operator, direction, stop_sequence,
        min(pulled_at) AS valid_from, first(next_pull ORDER BY pull_no DESC) AS valid_to,
        bus_stop_code, distance_km, wd_first_bus, wd_last_bus, sat_first_bus, sat_last_bus,
        sun_first_bus, sun_last_bus
    FROM runs
    GROUP BY ALL
)
