WITH hours AS (
    SELECT bus_stop_code, ${day_type} AS day_type, hour(fetched_at)::INT AS hour_of_day,
        count(*) FILTER (load_category = 'light') AS light_buses,
        count(*) FILTER (load_category = 'medium') AS medium_buses,
        count(*) FILTER (load_category = 'heavy') AS heavy_buses,
        count(*) FILTER (load_category = 'unknown') AS unknown_buses,
        100 * heavy_buses / nullif(count(*) - unknown_buses, 0) AS pct_heavy
    FROM (${typed_arrivals})
    GROUP BY bus_stop_code, day_type, hour_of_day
)
SELECT *, pct_heavy IS NOT NULL AND row_number() OVER (PARTITION BY bus_stop_code, day_type
    ORDER BY pct_heavy DESC NULLS LAST, hour_of_day) = 1 AS is_peak
FROM hours
