WITH centred AS (
    SELECT *, count(*) OVER history AS days,
        median(avg_delay_minutes::DECIMAL(18, 6)) OVER history AS middle,
        abs(avg_delay_minutes::DECIMAL(18, 6) - middle) AS distance
    FROM (${daily_kpis})
    WINDOW history AS (PARTITION BY bus_stop_code, service_no, operator)
), spread AS (
    SELECT *, median(distance) OVER (PARTITION BY bus_stop_code, service_no, operator) AS usual
    FROM centred
)
SELECT bus_stop_code, date, service_no, operator, avg_delay_minutes, days::INT AS history_days,
       middle::DOUBLE AS median_delay, usual::DOUBLE AS mad,
       CASE WHEN days >= 4 THEN distance > 5 * usual END AS is_anomaly
FROM spread
