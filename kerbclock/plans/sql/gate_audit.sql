WITH answers AS (
    SELECT run_id, CASE WHEN ${is_json_object} THEN body::JSON END AS doc
    FROM fetch_attempts
    WHERE http_status < 400
), listings AS (
    SELECT run_id, max(len(json_extract(doc, '$.Services[*]'))) AS services
    FROM answers
    WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.Services'), 'NULL') IN ('ARRAY', 'NULL')
    GROUP BY run_id
)
SELECT bus_stop_code, strftime(started_at, '%Y-%m-%d') AS date,
    count(*) FILTER (decision = 'run') AS polled_runs,
    count(*) FILTER (decision = 'run' AND services = 0) AS idle_runs,
    count(*) FILTER (decision <> 'run') AS skipped_runs,
    count(*) FILTER (decision <> 'run' AND services > 0) AS missed_runs,
    min(started_at) FILTER (decision <> 'run' AND services > 0) AS first_missed
FROM (${gate_decisions}) LEFT JOIN listings USING (run_id)
GROUP BY ALL
