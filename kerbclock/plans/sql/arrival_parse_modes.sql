SELECT bus_stop_code, date, count(*) AS records,
    count(eta) AS iso_parsed, count(legacy_eta) AS compat_parsed,
    round(sum(100 * eta)::BIGINT / count(eta)) / 100 AS iso_avg_minutes,
    round(sum(100 * legacy_eta)::BIGINT / count(legacy_eta)) / 100 AS compat_avg_minutes
FROM (
    SELECT *, if(regexp_full_match(estimated_arrival_str, '.{19}\.\d{3}'), eta, NULL) AS legacy_eta
    FROM (${typed_arrivals})
)
GROUP BY bus_stop_code, date
