SELECT bus_stop_code, service_no, operator, time_column, time_text, count(*) AS route_rows
FROM bus_routes
UNPIVOT (time_text FOR time_column IN (wd_first_bus, wd_last_bus, sat_first_bus, sat_last_bus,
                                       sun_first_bus, sun_last_bus))
WHERE NOT regexp_full_match(time_text, '\s*(-|([01]\d|2[0-3])[0-5]\d)?\s*')
GROUP BY ALL
