SELECT floor(place.lat * 500)::INT AS cell_y, floor(place.lon * 500)::INT AS cell_x,
    count(*) AS reports, count(*) FILTER (load_category = 'heavy') AS heavy_reports,
    count(DISTINCT service_no) AS services
FROM (${typed_arrivals})
WHERE place IS NOT NULL
GROUP BY cell_y, cell_x
