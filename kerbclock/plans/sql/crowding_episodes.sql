WITH runs AS (
    SELECT *, sum(if(load1 = 'heavy' AND prev.load1 = 'heavy' AND elapsed <= 5, 0, 1))
        OVER (${series_order}) AS run_no
    FROM (${scored_snapshots})
)
SELECT bus_stop_code, date, service_no, operator,
    row_number() OVER (PARTITION BY bus_stop_code, date, service_no, operator
                       ORDER BY run_no)::INT AS episode_no,
    min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch,
    count(*) AS snapshot_rows, count(*) FILTER (load2 IN ('light', 'medium')) AS relief_snapshots
FROM runs
GROUP BY bus_stop_code, date, service_no, operator, run_no
HAVING count(*) >= 3
