-- The finished poll files, with their content as doc where it is one JSON object.
SELECT file_path, modified_at, split_part(file_path, '/', -1) AS source_file,
       CASE WHEN ${is_json_object} THEN body::JSON END AS doc
FROM (SELECT *, content AS body FROM poll_files)
WHERE ends_with(file_path, '.json')
