WITH landed AS (
    SELECT bus_stop_code, fetched_at, source_file, min(landed_at) AS landing,
           floor((epoch_us(landing) - epoch_us(fetched_at)) / 1000000)::BIGINT AS lag
    FROM (${timed_arrivals})
    GROUP BY bus_stop_code, fetched_at, source_file
)
SELECT bus_stop_code, strftime(fetched_at, '%Y-%m-%d') AS date, count(*) AS files,
    count(*) FILTER (lag > 120) AS late_files,
    count(*) FILTER (landing::DATE > fetched_at::DATE) AS next_day_files,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_seconds,
    max(lag) AS max_lag_seconds
FROM landed
GROUP BY bus_stop_code, date
