-- Each offset that a pull asks for in turn, with its routes; null where the page is lacking.
WITH RECURSIVE opened AS (
    SELECT *, CASE WHEN ${is_json_object} THEN body::JSON END AS doc FROM route_pages
), pages AS MATERIALIZED (
    SELECT district, pulled_at, skip_rows, json_extract(doc, '$.value[*]') AS routes
    FROM opened
    WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.value'), 'NULL') IN ('ARRAY', 'NULL')
      AND list_has_all(['OBJECT'], json_type(doc, '$.value[*]'))
    QUALIFY row_number() OVER (PARTITION BY district, pulled_at, skip_rows ORDER BY page_id DESC) = 1
), needed AS (
    SELECT DISTINCT district, pulled_at, 0::BIGINT AS skip_rows FROM route_pages
    UNION ALL
    SELECT district, pulled_at, needed.skip_rows + len(routes)
    FROM needed JOIN pages USING (district, pulled_at, skip_rows)
    WHERE len(routes) >= 500
)
SELECT *, bool_and(routes IS NOT NULL) OVER (PARTITION BY district, pulled_at) AS is_complete
FROM needed LEFT JOIN pages USING (district, pulled_at, skip_rows)
