WITH polls AS (
    SELECT *, if(fetched_at <= lag(fetched_at) OVER (PARTITION BY bus_stop_code ORDER BY fetched_at)
                 + INTERVAL 300 SECOND, 0, 1) AS is_new
    FROM (SELECT DISTINCT bus_stop_code, fetched_at FROM (${timed_arrivals}))
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY bus_stop_code ORDER BY fetched_at) AS session_no FROM polls
)
SELECT bus_stop_code, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS polls
FROM numbered
GROUP BY bus_stop_code, session_no
