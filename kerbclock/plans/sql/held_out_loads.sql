-- What the crowding forecast has to predict.
SELECT bus_stop_code, fetch_timestamp, service_no, operator, load_category
FROM (${typed_arrivals})
WHERE bus_rank = 1 AND load_category <> 'unknown' AND date IN (${held_out_dates})
