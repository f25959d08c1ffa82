-- The daily KPIs with their place in the report.
SELECT row_number() OVER (ORDER BY date, service_no NULLS FIRST, operator NULLS FIRST,
                          bus_stop_code NULLS FIRST) AS row_no, *
FROM (${daily_kpis})
