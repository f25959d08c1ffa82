SELECT bus_stop_code, date, count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (outcome = 'silent') AS silent_runs,
    count(DISTINCT run_id) FILTER (outcome = 'first_call') AS first_call_runs,
    count(DISTINCT run_id) FILTER (outcome = 'recovered') AS recovered_runs,
    count(DISTINCT run_id) FILTER (outcome = 'failed') AS failed_runs,
    count(millis) AS attempts, count(millis) - count(http_status) AS timeouts,
    list(millis ORDER BY millis NULLS LAST)[(95 * count(millis) + 99) // 100] AS p95_millis
FROM (${run_outcomes})
LEFT JOIN (
    SELECT DISTINCT attempt_id AS call_id, run_id, http_status,
           floor((epoch_us(finished_at) - epoch_us(requested_at)) / 1000)::BIGINT AS millis
    FROM fetch_attempts
) USING (run_id)
GROUP BY bus_stop_code, date
