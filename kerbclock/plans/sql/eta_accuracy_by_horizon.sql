SELECT operator, least(floor(eta / 5) * 5, 30)::INT AS horizon_minutes, count(*) AS sightings,
    avg(miss) AS mean_error_seconds, avg(abs(miss)) AS mean_abs_error_seconds,
    100 * count(*) FILTER (abs(miss) <= 120) / count(*) AS pct_within_2_minutes
FROM (SELECT *, date_diff('second', due, arrival) AS miss FROM (${verified_sightings}))
GROUP BY operator, horizon_minutes
