-- Each poll file with its status and its services.
WITH opened AS (
    SELECT *, json_extract(doc, '$.data.Services[*]') AS services FROM (${json_objects})
), shapes AS (
    SELECT *, flatten([[json_type(doc, '$.data')], json_type(doc, '$.data.Services[*]'),
        json_type(doc, '$.data.Services[*].NextBus'), json_type(doc, '$.data.Services[*].NextBus2'),
        json_type(doc, '$.data.Services[*].NextBus3')]) AS object_types
    FROM opened
)
SELECT *, CASE WHEN doc IS NULL THEN 'bad_json'
    WHEN json_type(doc, '$.data.Services') NOT IN ('ARRAY', 'NULL')
        OR NOT list_has_all(['OBJECT', 'NULL'], object_types) THEN 'bad_shape'
    ELSE 'ok' END AS status
FROM shapes
