WITH answers AS (
    SELECT * FROM poll_runs JOIN (${judged_attempts}) USING (run_id)
    WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY call_no) = 1
)
SELECT bus_stop_code, strftime(finished_at, '%Y-%m-%d_%H-%M-%S.json') AS source_file,
    strftime(finished_at, '%Y-%m-%dT%H:%M:%S') AS ingestion_timestamp, run_id, attempt_id,
    printf('{"ingestion_timestamp":"%s","bus_stop_code":%s,"data":%s}',
           ingestion_timestamp, to_json(bus_stop_code)::VARCHAR, body) AS envelope
FROM answers
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, source_file
                           ORDER BY finished_at DESC, attempt_id DESC) = 1
