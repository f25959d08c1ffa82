WITH cases AS (
    SELECT bus_stop_code, date, service_no, operator,
           unnest([expected1, expected2]) AS expected, unnest([drift1, drift2]) AS drift,
           unnest([on_time1, on_time2]) AS on_time
    FROM (${scored_snapshots})
)
SELECT bus_stop_code, date, service_no, operator,
    count(*) - count(expected) AS unmatched_cases,
    count(expected) - count(drift) AS vanished_cases,
    count(*) FILTER (drift < -2) AS early_cases,
    count(*) FILTER (abs(drift) <= 2) AS on_time_cases,
    count(*) FILTER (drift > 2) AS late_cases,
    round(10000 * sum(on_time) / count(*)) / 100 AS pct_on_time,
    round(10000 * on_time_cases / nullif(count(drift), 0)) / 100 AS pct_on_time_measured
FROM cases
GROUP BY bus_stop_code, date, service_no, operator
