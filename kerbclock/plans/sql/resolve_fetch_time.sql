WITH written AS (
    SELECT file_path, source_file,
        regexp_extract(ingestion_timestamp,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$',
            1) AS in_envelope,
        regexp_extract(source_file,
            '^(\d{4}-\d\d-\d\d_(?:[01]\d|2[0-3])-[0-5]\d-[0-5]\d)\.json$', 1) AS in_name
    FROM (${raw_poll_scan})
    WHERE status = 'ok'
), times AS (
    SELECT *, if(in_envelope >= '0001', TRY_CAST(in_envelope AS TIMESTAMP), NULL) AS envelope_time,
           if(in_name >= '0001', try_strptime(in_name, '%Y-%m-%d_%H-%M-%S'), NULL) AS name_time
    FROM written
)
SELECT file_path, source_file,
    CASE WHEN envelope_time IS NOT NULL THEN 'envelope' WHEN name_time IS NOT NULL THEN 'file_name'
        ELSE 'none' END AS time_source,
    coalesce(envelope_time, name_time)::VARCHAR AS fetch_timestamp,
    left(fetch_timestamp, 10) AS date
FROM times
