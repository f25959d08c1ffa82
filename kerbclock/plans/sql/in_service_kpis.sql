WITH snapshots AS (
    SELECT *, count(*) FILTER (NOT in_service)
        OVER (PARTITION BY bus_stop_code, date, service_no, operator) AS left_out
    FROM (${gated_snapshots})
    QUALIFY in_service
)
SELECT bus_stop_code, date, service_no, operator, ${kpi_measures}, left_out AS snapshots_excluded
FROM (${scoring})
GROUP BY bus_stop_code, date, service_no, operator, left_out
