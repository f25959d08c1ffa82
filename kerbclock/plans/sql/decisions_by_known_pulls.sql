-- Every run goes through all the pulls before it.
WITH pulls AS (${route_pull_audit}), known AS (
    SELECT run_id, bus_stop_code, started_at::DATE AS date, district,
        max(pulled_at) FILTER (is_complete) AS pulled_at, arg_max(is_complete, pulled_at) AS is_current
    FROM poll_runs JOIN pulls ON pulls.pulled_at <= started_at
    GROUP BY run_id, bus_stop_code, started_at, district
), times AS (
    SELECT run_id, date, district, is_current, [
        TRY_CAST(regexp_extract(text, '^\s*(([01][0-9]|2[0-3])[0-5][0-9])\s*$', 1) AS INT)
        FOR text IN CASE ${day_type} WHEN 'SAT' THEN [sat_first_bus, sat_last_bus]
            WHEN 'SUN' THEN [sun_first_bus, sun_last_bus] ELSE [wd_first_bus, wd_last_bus] END
    ] AS hhmm
    FROM known JOIN (${pulled_routes}) USING (district, pulled_at, bus_stop_code)
), windows AS (
    SELECT run_id, min(district) FILTER (NOT is_current) AS failed_district,
        min(date + to_minutes(hhmm[1] // 100 * 60 + hhmm[1] % 100 - 5)) AS opens,
        max(date + to_minutes(hhmm[2] // 100 * 60 + hhmm[2] % 100 + 20)) AS closes,
        failed_district IS NULL AND opens IS NOT NULL AND closes IS NOT NULL AS has_window
    FROM times
    GROUP BY run_id
)
SELECT run_id, bus_stop_code, started_at,
    if(has_window, opens, NULL) AS window_start, if(has_window, closes, NULL) AS window_end,
    CASE WHEN failed_district IS NOT NULL THEN 'pull_failed' WHEN window_start IS NULL THEN 'no_window'
         WHEN started_at BETWEEN opens AND closes THEN 'run' ELSE 'outside' END AS decision,
    failed_district
FROM poll_runs LEFT JOIN windows USING (run_id)
