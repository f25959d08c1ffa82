WITH feed AS (${dedup_arrivals}),
both_sides AS (
    SELECT bus_stop_code, service_no, operator, fetch_timestamp FROM feed
    UNION ALL
    SELECT bus_stop_code, service_no, operator, NULL FROM bus_routes
    WHERE bus_stop_code IN (SELECT bus_stop_code FROM feed)
)
SELECT bus_stop_code, service_no, operator,
    CASE count(fetch_timestamp) WHEN 0 THEN 'routes_only' WHEN count(*) THEN 'feed_only'
        ELSE 'both' END AS status,
    count(DISTINCT fetch_timestamp) AS polls, count(*) - count(fetch_timestamp) AS route_rows,
    max(fetch_timestamp) AS last_seen
FROM both_sides
GROUP BY bus_stop_code, service_no, operator
