SELECT stop AS bus_stop_code, date, route_rows,
       midnight + to_minutes(opens) AS window_start, midnight + to_minutes(closes) AS window_end
FROM (${stop_calendar})
