WITH calls AS (
    SELECT bus_stop_code, service_no, operator, direction, min(stop_sequence) AS stop_sequence
    FROM bus_routes
    WHERE direction IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY ALL
)
SELECT date, service_no, operator, direction, bus_stop_code, stop_sequence, avg_delay_minutes,
    lag(bus_stop_code) OVER along AS prev_stop_code,
    round(avg_delay_minutes - lag(avg_delay_minutes) OVER along, 2) AS delay_change
FROM calls JOIN (${daily_kpis}) USING (bus_stop_code, service_no, operator)
WINDOW along AS (PARTITION BY date, service_no, operator, direction
                 ORDER BY stop_sequence, bus_stop_code)
