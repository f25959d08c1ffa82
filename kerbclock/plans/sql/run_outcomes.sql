SELECT run_id, bus_stop_code, strftime(started_at, '%Y-%m-%d') AS date, started_at,
    CASE WHEN count(call_no) = 0 THEN 'silent' WHEN NOT bool_or(is_good) THEN 'failed'
         WHEN bool_or(is_good AND call_no = 1) THEN 'first_call' ELSE 'recovered' END AS outcome,
    first(http_status ORDER BY call_no DESC) AS last_http_status,
    arg_min(attempt_id, call_no) FILTER (is_good) AS attempt_id,
    arg_min(finished_at, call_no) FILTER (is_good) AS finished_at
FROM poll_runs LEFT JOIN (${judged_attempts}) USING (run_id)
GROUP BY run_id, bus_stop_code, started_at
