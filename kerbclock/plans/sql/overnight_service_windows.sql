SELECT stop AS bus_stop_code, date, midnight + to_minutes(opens) AS window_start,
       midnight + to_minutes(closes_overnight) AS window_end,
       closes_overnight - closes AS minutes_gained
FROM (${stop_calendar})
