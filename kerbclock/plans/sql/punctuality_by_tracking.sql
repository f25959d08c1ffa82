WITH next_buses AS (
    SELECT [bus_stop_code, fetch_timestamp, service_no, operator] AS poll, monitored
    FROM (${dedup_arrivals})
    WHERE bus_rank = 1
)
SELECT operator,
    CASE monitored WHEN 1 THEN 'tracked' WHEN 0 THEN 'untracked' ELSE 'unknown' END AS tracking,
    count(*) AS compared_buses,
    round(10000 * sum(on_time1) / count(*)) / 100 AS pct_on_time,
    round(sum(100 * delay1)::BIGINT / count(*)) / 100 AS avg_delay_minutes,
    round(sum(100 * abs(capped1))::BIGINT / count(*)) / 100 AS avg_abs_drift_minutes
FROM (${scored_snapshots})
JOIN next_buses ON poll IS NOT DISTINCT FROM [bus_stop_code, fetch_timestamp, service_no, operator]
WHERE drift1 IS NOT NULL AND elapsed <= 5
GROUP BY ALL
