WITH compared AS (
    SELECT *, if(estimated_arrival_ts = lag(estimated_arrival_ts) OVER series
                 AND fetched_at <= lag(fetched_at) OVER series + INTERVAL 300 SECOND, 0, 1) AS is_new
    FROM (${typed_arrivals})
    WHERE bus_rank = 1
    WINDOW series AS (${series_order})
), runs AS (
    SELECT *, sum(is_new) OVER (${series_order}) AS run_no FROM compared
)
SELECT bus_stop_code, date, service_no, operator,
    min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch, count(*) AS polls,
    estimated_arrival_ts, estimated_arrival_ts < max(fetched_at) AS overdue
FROM runs
GROUP BY bus_stop_code, date, service_no, operator, run_no, estimated_arrival_ts
HAVING polls >= 3
