-- By brute force: every poll is aggregated with all the snapshots before it.
WITH scored AS (${scored_snapshots}),
moments AS (
    SELECT DISTINCT bus_stop_code AS stop, date AS day, service_no AS service, operator AS company,
           fetch_timestamp AS moment
    FROM scored
)
SELECT bus_stop_code, date, moment AS fetch_timestamp, service_no, operator, ${kpi_measures}
FROM moments
JOIN scored ON bus_stop_code = stop AND date = day AND service_no IS NOT DISTINCT FROM service
    AND scored.operator IS NOT DISTINCT FROM company AND scored.fetch_timestamp <= moment
GROUP BY bus_stop_code, date, moment, service_no, operator
