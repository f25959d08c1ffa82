-- Each route row once per day type, with its first and last bus in minutes where readable.
WITH by_day AS (
    SELECT bus_stop_code, service_no, operator, unnest(['WD', 'SAT', 'SUN']) AS day_type,
        regexp_replace(unnest([wd_first_bus, sat_first_bus, sun_first_bus]), '^\s+|\s+$', '', 'g')
            AS first_text,
        regexp_replace(unnest([wd_last_bus, sat_last_bus, sun_last_bus]), '^\s+|\s+$', '', 'g')
            AS last_text
    FROM bus_routes
), clock AS (
    SELECT m::INT AS minutes, printf('%02d%02d', m // 60, m % 60) AS hhmm FROM range(1440) AS day(m)
)
SELECT by_day.*, opening.minutes AS first_bus, closing.minutes AS last_bus,
       last_bus + if(last_bus < first_bus, 1440, 0) AS last_bus_overnight
FROM by_day
LEFT JOIN clock AS opening ON opening.hhmm = first_text
LEFT JOIN clock AS closing ON closing.hhmm = last_text
