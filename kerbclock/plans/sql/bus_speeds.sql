SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
       place1.lat::DOUBLE AS latitude, place1.lon::DOUBLE AS longitude,
       distance_km, speed_kmh, speed_kmh <= 100 AS plausible
FROM (${movements})
