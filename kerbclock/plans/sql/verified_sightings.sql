-- The earlier sightings of buses that were seen to arrive.
SELECT *, first_value(due) OVER latest_first AS arrival
FROM (${sightings})
WINDOW latest_first AS (PARTITION BY bus_stop_code, date, service_no, operator, stretch_no, bus_no
                        ORDER BY poll_no DESC)
QUALIFY first_value(bus_rank = 1 AND eta <= 2) OVER latest_first
    AND row_number() OVER latest_first > 1 AND eta >= 0
