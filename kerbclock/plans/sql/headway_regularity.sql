WITH gaps AS (
    SELECT *, date_diff('second', lag(departed_at) OVER (
        PARTITION BY bus_stop_code, date, service_no, operator, stretch_no ORDER BY departed_at),
        departed_at) AS gap
    FROM (${bus_departures})
)
SELECT bus_stop_code, date, service_no, operator, count(*) AS headways,
    avg(gap) AS mean_headway_seconds, max(gap) AS max_headway_seconds,
    count(*) FILTER (gap <= 120) AS bunched_headways,
    sum(gap::HUGEINT * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM gaps
WHERE gap IS NOT NULL
GROUP BY bus_stop_code, date, service_no, operator
