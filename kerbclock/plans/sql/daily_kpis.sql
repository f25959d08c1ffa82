SELECT bus_stop_code, date, service_no, operator, ${kpi_measures}
FROM (${scored_snapshots})
GROUP BY bus_stop_code, date, service_no, operator
