WITH answers AS (
    SELECT run_id, min(task_try) AS answered_in FROM (${judged_attempts}) WHERE is_good GROUP BY ALL
)
SELECT min(run_id) AS cycle_id, scheduled_at, count(*) AS runs,
    count(*) FILTER (decision = 'run') AS due_runs,
    count(answered_in) FILTER (decision = 'run') AS answered_runs,
    count(*) FILTER (decision = 'run' AND answered_in IS DISTINCT FROM 1) AS retry_runs,
    CASE WHEN due_runs = 0 THEN 'skipped' WHEN answered_runs = 0 THEN 'failed'
         WHEN answered_runs < due_runs THEN 'partial' ELSE 'ok' END AS status
FROM poll_runs JOIN (${gate_decisions}) USING (run_id) LEFT JOIN answers USING (run_id)
GROUP BY scheduled_at, if(scheduled_at IS NULL, run_id, NULL)
