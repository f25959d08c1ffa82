WITH RECURSIVE nodes AS (
    SELECT file_path, modified_at, '$' AS json_path, doc AS node FROM (${json_objects})
    UNION ALL
    SELECT file_path, modified_at,
        json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
         WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
    count(*) AS occurrences, count(DISTINCT file_path) AS files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM nodes
WHERE json_path <> '$'
GROUP BY ALL
