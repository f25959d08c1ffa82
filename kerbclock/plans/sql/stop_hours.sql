-- Each stop's buffered window per day type, in minutes after midnight.
SELECT bus_stop_code AS stop, day_type, count(*) AS route_rows,
    if(count(last_bus) > 0, min(first_bus) - 5, NULL) AS opens,
    if(count(first_bus) > 0, max(last_bus) + 20, NULL) AS closes,
    if(count(first_bus) > 0, max(last_bus_overnight) + 20, NULL) AS closes_overnight
FROM (${timetables})
WHERE bus_stop_code IS NOT NULL
GROUP BY bus_stop_code, day_type
