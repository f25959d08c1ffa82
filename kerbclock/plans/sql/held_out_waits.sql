-- What the correction of estimates has to predict.
SELECT bus_stop_code, fetch_timestamp, service_no, operator, bus_rank, eta::DOUBLE AS feed_minutes,
       date_diff('second', fetch_timestamp::TIMESTAMP, arrival) / 60 AS actual_minutes
FROM (${verified_sightings})
WHERE date IN (${held_out_dates})
