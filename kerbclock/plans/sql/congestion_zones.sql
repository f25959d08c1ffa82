WITH RECURSIVE cells AS MATERIALIZED (
    SELECT floor(place1.lat * 500)::INT AS cell_y, floor(place1.lon * 500)::INT AS cell_x,
           count(*) AS readings, count(*) FILTER (speed_kmh < 10) AS slow_readings
    FROM (${movements})
    WHERE speed_kmh <= 100
    GROUP BY cell_y, cell_x
    HAVING readings >= 3 AND 2 * slow_readings >= readings
), reach AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM cells
    UNION
    SELECT reach.cell_y, reach.cell_x, cells.cell_y, cells.cell_x
    FROM reach JOIN cells ON abs(cells.cell_y - y) <= 1 AND abs(cells.cell_x - x) <= 1
)
SELECT cell_y, cell_x, readings, slow_readings,
       min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x, count(*) AS zone_cells
FROM cells JOIN reach USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, readings, slow_readings
