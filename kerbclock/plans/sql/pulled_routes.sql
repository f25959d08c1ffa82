-- The route rows of all complete pulls.
WITH listed AS (
    SELECT district, pulled_at, skip_rows + unnest(range(len(routes))) AS list_position,
           unnest(routes) AS route
    FROM (${page_walks})
    WHERE is_complete
), numbered AS (
    SELECT *, [TRY_CAST(value::VARCHAR AS DOUBLE)
               FOR value IN json_extract(route, ['Direction', 'StopSequence', 'Distance'])] AS numbers
    FROM listed
)
SELECT district, pulled_at, list_position,
    route ->> 'BusStopCode' AS bus_stop_code, route ->> 'ServiceNo' AS service_no,
    route ->> 'Operator' AS operator,
    if(numbers[1] % 1 = 0, TRY_CAST(numbers[1] AS INT), NULL) AS direction,
    if(numbers[2] % 1 = 0, TRY_CAST(numbers[2] AS INT), NULL) AS stop_sequence,
    if(isfinite(numbers[3]), numbers[3], NULL) AS distance_km,
    route ->> 'WD_FirstBus' AS wd_first_bus, route ->> 'WD_LastBus' AS wd_last_bus,
    route ->> 'SAT_FirstBus' AS sat_first_bus, route ->> 'SAT_LastBus' AS sat_last_bus,
    route ->> 'SUN_FirstBus' AS sun_first_bus, route ->> 'SUN_LastBus' AS sun_last_bus
FROM numbered
