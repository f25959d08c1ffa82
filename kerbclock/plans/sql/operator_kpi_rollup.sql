WITH levels AS (
    SELECT grouping(operator, service_no, date) AS rolled_up, operator, service_no, date,
           count(*) AS snapshot_rows, ${kpi_measures}
    FROM (${scored_snapshots})
    GROUP BY GROUPING SETS ((operator, service_no), (operator, date), (operator), (date), ())
)
SELECT CASE rolled_up WHEN 1 THEN 'operator_service' WHEN 2 THEN 'operator_date'
           WHEN 3 THEN 'operator' WHEN 6 THEN 'date' ELSE 'total' END AS grain,
    operator, service_no, date, snapshot_rows,
    avg_delay_minutes, pct_on_time, pct_heavy_load, pct_medium_load
FROM levels
WHERE snapshot_rows > 0
