WITH daily AS (SELECT *, TRY_CAST(date AS DATE) AS day FROM (${daily_kpis}))
SELECT today.bus_stop_code, today.date, today.service_no, today.operator, today.pct_on_time,
    round(today.pct_on_time - max(past.pct_on_time) FILTER (past.day = today.day - 1), 2) AS change_1d,
    round(today.pct_on_time - max(past.pct_on_time) FILTER (past.day = today.day - 7), 2) AS change_7d,
    (count(*) FILTER (past.day > today.day - 7))::INT AS days_7d,
    sum(past.pct_on_time * past.num_snapshots) FILTER (past.day > today.day - 7)
        / sum(past.num_snapshots) FILTER (past.day > today.day - 7) AS pct_on_time_7d
FROM daily AS today
JOIN daily AS past ON past.bus_stop_code = today.bus_stop_code
    AND past.service_no IS NOT DISTINCT FROM today.service_no
    AND past.operator IS NOT DISTINCT FROM today.operator
    AND past.day BETWEEN today.day - 7 AND today.day
GROUP BY today.bus_stop_code, today.date, today.service_no, today.operator, today.pct_on_time
