SELECT bus_stop_code, date, service_no, operator, hour(fetched_at)::INT AS hour_of_day,
       ${kpi_measures}
FROM (${scored_snapshots})
GROUP BY bus_stop_code, date, service_no, operator, hour_of_day
