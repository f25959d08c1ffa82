SELECT bus_stop_code, service_no, count(*) AS approx_reports,
    row_number() OVER (ORDER BY count(*) DESC, bus_stop_code, service_no)::INT AS leader_rank
FROM (${dedup_arrivals})
WHERE load = 'LSD' AND service_no IS NOT NULL
GROUP BY bus_stop_code, service_no
QUALIFY leader_rank <= 20
