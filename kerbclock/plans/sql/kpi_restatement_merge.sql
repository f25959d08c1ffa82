WITH punctual AS (
    SELECT * FROM arrivals WHERE strftime(landed_at, '%Y-%m-%d') <= left(fetch_timestamp, 10)
), published AS (
    WITH arrivals AS (FROM punctual) SELECT * FROM (${daily_kpis})
)
SELECT restated.*,
    CASE WHEN published.date IS NULL THEN 'inserted'
         WHEN published IS DISTINCT FROM restated THEN 'updated'
         ELSE 'unchanged' END AS change_type,
    published.num_snapshots AS published_num_snapshots
FROM (${daily_kpis}) AS restated
LEFT JOIN published
    ON published.bus_stop_code = restated.bus_stop_code AND published.date = restated.date
    AND published.service_no IS NOT DISTINCT FROM restated.service_no
    AND published.operator IS NOT DISTINCT FROM restated.operator
