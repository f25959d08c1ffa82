SELECT file_path, source_file, status,
    if(status = 'ok', doc ->> 'ingestion_timestamp', NULL) AS ingestion_timestamp,
    if(status = 'ok', doc ->> 'bus_stop_code', NULL) AS bus_stop_code,
    if(status = 'ok', len(services), NULL)::INT AS num_services
FROM (${scanned_files})
