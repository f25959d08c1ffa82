SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
    prev.fetch_timestamp AS prev_fetch_timestamp,
    prev.etas[1]::DOUBLE AS prev_bus1_eta,
    prev.etas[2]::DOUBLE AS prev_bus2_eta,
    prev.etas[3]::DOUBLE AS prev_bus3_eta,
    elapsed::DOUBLE AS elapsed_minutes_since_prev,
    shift AS rollover_shift_1,
    prev.etas[1 + shift]::DOUBLE AS matched_prev_for_bus1,
    prev.etas[2 + shift]::DOUBLE AS matched_prev_for_bus2,
    expected1::DOUBLE AS expected_bus1_eta,
    expected2::DOUBLE AS expected_bus2_eta
FROM (${scored_snapshots})
