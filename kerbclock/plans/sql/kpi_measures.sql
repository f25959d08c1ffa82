-- The twelve measures, as aggregates of scored snapshots.
count(DISTINCT (bus_stop_code, source_file)) AS num_snapshots,
round(sum(100 * eta1)::BIGINT / count(eta1)) / 100 AS avg_bus1_eta_minutes,
round(sum(100 * eta2)::BIGINT / count(eta2)) / 100 AS avg_bus2_eta_minutes,
round(sum(100 * delay1)::BIGINT / count(*)) / 100 AS avg_bus1_delay_minutes,
round(sum(100 * delay2)::BIGINT / count(*)) / 100 AS avg_bus2_delay_minutes,
round(sum(100 * (delay1 + delay2))::BIGINT / (2 * count(*))) / 100 AS avg_delay_minutes,
round(10000 * sum(on_time1 + on_time2) / (2 * count(*))) / 100 AS pct_on_time,
round(sum(100 * capped1)::BIGINT / count(capped1)) / 100 AS avg_bus1_eta_drift,
round(sum(100 * capped2)::BIGINT / count(capped2)) / 100 AS avg_bus2_eta_drift,
round(10000 * sum(len([1 FOR bus IN [load1, load2, load3] IF bus = 'heavy']))
      / (3 * count(*))) / 100 AS pct_heavy_load,
round(10000 * sum(len([1 FOR bus IN [load1, load2, load3] IF bus = 'medium']))
      / (3 * count(*))) / 100 AS pct_medium_load,
CASE WHEN bool_or('heavy' IN (load1, load2, load3)) THEN 'high'
     WHEN bool_or('medium' IN (load1, load2, load3)) THEN 'medium'
     ELSE 'low' END AS peak_crowding_level
