-- The transitive closure of services that share a stop.
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT DISTINCT bus_stop_code, service_no FROM bus_routes WHERE bus_stop_code IS NOT NULL
), meetings AS MATERIALIZED (
    SELECT DISTINCT one.service_no AS service, other.service_no AS meets
    FROM calls AS one JOIN calls AS other USING (bus_stop_code)
    WHERE one.service_no IS NOT NULL AND other.service_no IS NOT NULL
), closure AS (
    SELECT service, meets FROM meetings
    UNION
    SELECT closure.service, meetings.meets FROM closure JOIN meetings ON meetings.service = closure.meets
), labels AS (
    SELECT service AS service_no, min(first_stop) AS label
    FROM closure
    JOIN (SELECT service_no AS meets, min(bus_stop_code) AS first_stop FROM calls GROUP BY ALL)
        USING (meets)
    GROUP BY service
), labelled AS (
    SELECT bus_stop_code, service_no,
           coalesce(min(label) OVER (PARTITION BY bus_stop_code), bus_stop_code) AS component_id
    FROM calls LEFT JOIN labels USING (service_no)
)
SELECT DISTINCT bus_stop_code, component_id,
    count(DISTINCT bus_stop_code) OVER (PARTITION BY component_id) AS component_stops,
    count(DISTINCT service_no) OVER (PARTITION BY component_id) AS component_services
FROM labelled
