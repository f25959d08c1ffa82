WITH sources AS (
    SELECT *, dense_rank() OVER (ORDER BY bus_stop_code, date, service_no, operator) AS series
    FROM (${snapshots})
    QUALIFY source_file = max(source_file)
        OVER (PARTITION BY bus_stop_code, fetched_at, service_no, operator)
), slots AS (
    SELECT series, unnest(generate_series(
        time_bucket(INTERVAL 2 MINUTES, min(fetched_at)), max(fetched_at), INTERVAL 2 MINUTES
    )) AS slot_start
    FROM sources
    GROUP BY series
), timeline AS (
    SELECT *,
        CASE WHEN fetched_at >= slot_start THEN 'observed'
             WHEN fetched_at >= slot_start - INTERVAL 300 SECONDS THEN 'filled' ELSE 'gap' END AS slot_state,
        if(slot_state = 'gap', NULL, list_min([due FOR due IN [due1, due2, due3] IF due >= slot_start]))
            AS next_due
    FROM slots ASOF JOIN sources
        ON slots.series = sources.series AND slot_start + INTERVAL 2 MINUTES > fetched_at
)
SELECT bus_stop_code, date, service_no, operator, slot_start, slot_state,
    fetch_timestamp AS source_fetch, date_diff('second', slot_start, next_due) AS wait_seconds,
    CASE next_due WHEN due1 THEN load1 WHEN due2 THEN load2 WHEN due3 THEN load3 END AS load_category
FROM timeline
