SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
    drift1::DOUBLE AS bus1_eta_drift, drift2::DOUBLE AS bus2_eta_drift,
    capped1::DOUBLE AS bus1_eta_drift_capped, capped2::DOUBLE AS bus2_eta_drift_capped,
    delay1::DOUBLE AS bus1_delay_minutes, delay2::DOUBLE AS bus2_delay_minutes,
    on_time1::DOUBLE AS bus1_on_time_flag, on_time2::DOUBLE AS bus2_on_time_flag
FROM (${scored_snapshots})
