SELECT runs.run_id, bus_stop_code, started_at, count(attempt_id) AS failed_attempts
FROM poll_runs AS runs
LEFT JOIN (${judged_attempts}) AS calls ON calls.run_id = runs.run_id
    AND finished_at BETWEEN started_at AND started_at + INTERVAL 120 SECOND
GROUP BY runs.run_id, bus_stop_code, started_at
HAVING count(*) FILTER (is_good) = 0
