-- Each call once, with whether it was good and its place among the calls of its run.
SELECT *, coalesce(http_status < 400, false) AND ${is_json_object} AS is_good,
       row_number() OVER (PARTITION BY run_id ORDER BY task_try, attempt_no, attempt_id) AS call_no
FROM (SELECT DISTINCT * FROM fetch_attempts)
