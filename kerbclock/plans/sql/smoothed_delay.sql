-- The recurrence itself, one snapshot at a time.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator, poll_no,
        dense_rank() OVER (ORDER BY bus_stop_code, date, service_no, operator) AS series_no,
        delay1::DOUBLE AS bus1_delay_minutes, pow(0.5, elapsed / 10) AS weight
    FROM (${scored_snapshots})
), levels AS (
    SELECT series_no, poll_no, bus1_delay_minutes AS smoothed_delay FROM steps WHERE poll_no = 1
    UNION ALL
    SELECT steps.series_no, steps.poll_no, weight * smoothed_delay + (1 - weight) * bus1_delay_minutes
    FROM levels JOIN steps ON steps.series_no = levels.series_no AND steps.poll_no = levels.poll_no + 1
)
SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
       bus1_delay_minutes, smoothed_delay
FROM steps JOIN levels USING (series_no, poll_no)
