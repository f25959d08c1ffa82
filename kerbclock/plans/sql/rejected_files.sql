SELECT file_path, source_file, modified_at, if(status = 'ok', 'no_fetch_time', status) AS reason
FROM (${scanned_files}) LEFT JOIN (${resolve_fetch_time}) USING (file_path, source_file)
WHERE fetch_timestamp IS NULL
