SELECT bus_stop_code, service_no, operator, day_type,
    min(first_bus) FILTER (last_bus IS NOT NULL) AS first_minute,
    max(last_bus_overnight) FILTER (first_bus IS NOT NULL) AS last_minute,
    count(*) FILTER (first_bus IS NULL AND first_text NOT IN ('', '-'))
        + count(*) FILTER (last_bus IS NULL AND last_text NOT IN ('', '-')) AS bad_times
FROM (${timetables})
GROUP BY bus_stop_code, service_no, operator, day_type
