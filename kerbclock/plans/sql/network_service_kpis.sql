SELECT date, service_no, operator, count(DISTINCT bus_stop_code) AS num_stops, ${kpi_measures}
FROM (${scored_snapshots})
GROUP BY date, service_no, operator
