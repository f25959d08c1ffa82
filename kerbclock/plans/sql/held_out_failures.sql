-- What the risk model has to predict.
SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
       1 - on_time1 AS off_time
FROM (${scored_snapshots})
WHERE expected1 IS NOT NULL AND elapsed <= 5 AND date IN (${held_out_dates})
