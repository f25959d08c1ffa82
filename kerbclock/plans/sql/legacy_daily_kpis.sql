-- Survivors are chosen first; then every estimate outside the fixed pattern becomes unreadable.
WITH survivors AS (
    SELECT * REPLACE (if(regexp_full_match(estimated_arrival_str, '.{19}\.\d{3}'),
                         estimated_arrival_str, 'unreadable') AS estimated_arrival_str)
    FROM (${dedup_arrivals})
)
SELECT * FROM (WITH arrivals AS (FROM survivors) SELECT * FROM (${daily_kpis}))
