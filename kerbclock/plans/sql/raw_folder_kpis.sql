WITH arrivals AS (${unpack_services})
SELECT * FROM (${daily_kpis})
