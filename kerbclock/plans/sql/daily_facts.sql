-- The facts of the star schema with their descriptions, but without the keys, which are arbitrary.
SELECT bus_stop_code, date, service_no, operator, ${day_type} AS day_type, count(*) AS snapshot_rows,
    count(eta1) AS bus1_eta_count, coalesce(sum(eta1), 0)::DOUBLE AS bus1_eta_sum,
    count(eta2) AS bus2_eta_count, coalesce(sum(eta2), 0)::DOUBLE AS bus2_eta_sum,
    sum(delay1 + delay2)::DOUBLE AS delay_minutes_sum,
    sum(on_time1 + on_time2)::BIGINT AS on_time_buses,
    sum(len([1 FOR load IN [load1, load2, load3] IF load = 'heavy']))::BIGINT AS heavy_buses,
    sum(len([1 FOR load IN [load1, load2, load3] IF load = 'medium']))::BIGINT AS medium_buses
FROM (${scored_snapshots})
GROUP BY bus_stop_code, date, service_no, operator
