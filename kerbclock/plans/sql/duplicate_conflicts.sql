SELECT bus_stop_code, fetch_timestamp, service_no, operator, bus_rank,
    count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT (estimated_arrival_str, load, monitored, latitude, longitude)) AS variants,
    min(source_file) AS kept_file,
    CASE WHEN variants > 1 THEN 'conflict' WHEN files > 1 THEN 'copied' ELSE 'repeated' END AS kind
FROM arrivals
GROUP BY bus_stop_code, fetch_timestamp, service_no, operator, bus_rank
HAVING copies > 1
