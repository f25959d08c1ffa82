WITH RECURSIVE rides AS MATERIALIZED (
    SELECT DISTINCT board.bus_stop_code AS origin, alight.bus_stop_code AS destination
    FROM bus_routes AS board JOIN bus_routes AS alight USING (service_no, direction)
    WHERE alight.stop_sequence > board.stop_sequence AND alight.bus_stop_code IS NOT NULL
), reached(stop, taken) USING KEY (stop) AS (
    SELECT '0050000', 0
    UNION ALL
    SELECT DISTINCT destination, taken + 1
    FROM reached JOIN rides ON origin = stop
    WHERE destination NOT IN (SELECT stop FROM recurring.reached)
)
SELECT DISTINCT bus_stop_code, taken AS rides
FROM bus_routes LEFT JOIN reached ON stop = bus_stop_code
WHERE bus_stop_code IS NOT NULL
