WITH timely AS (${timely_arrivals}),
windowed AS (
    WITH arrivals AS (FROM timely)
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(unnest([0, 10, 20]))
        AS window_start
    FROM (${typed_arrivals})
)
SELECT bus_stop_code, window_start, count(*) AS buses,
    count(*) FILTER (load_category = 'heavy') AS heavy_buses,
    count(*) FILTER (load_category = 'medium') AS medium_buses,
    round((sum(100 * eta) FILTER (bus_rank = 1))::BIGINT / count(eta) FILTER (bus_rank = 1)) / 100
        AS avg_bus1_eta_minutes
FROM windowed
GROUP BY bus_stop_code, window_start
