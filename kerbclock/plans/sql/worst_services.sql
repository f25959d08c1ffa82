SELECT date,
    row_number() OVER (PARTITION BY date
        ORDER BY avg_delay_minutes DESC, service_no, operator NULLS LAST)::INT AS delay_rank,
    service_no, operator, num_snapshots, avg_delay_minutes, pct_on_time
FROM (${network_service_kpis})
WHERE service_no IS NOT NULL AND num_snapshots >= 10
QUALIFY delay_rank <= 10
