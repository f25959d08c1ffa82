SELECT bus_stop_code, service_no, operator, fetch_timestamp, source_file,
       bus1_eta, bus2_eta, bus3_eta, bus1_load_category, bus2_load_category, bus3_load_category
FROM (${snapshot_pivot})
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, service_no, operator
                           ORDER BY fetch_timestamp DESC, source_file) = 1
