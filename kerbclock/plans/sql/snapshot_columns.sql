-- The published columns of a snapshot.
bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
eta1::DOUBLE AS bus1_eta, eta2::DOUBLE AS bus2_eta, eta3::DOUBLE AS bus3_eta,
load1 AS bus1_load_category, load2 AS bus2_load_category, load3 AS bus3_load_category
