SELECT file_path, modified_at, strftime(modified_at, '%Y-%m-%d') AS landing_date,
       strlen(content) AS content_bytes, sha256(content) AS content_sha256
FROM poll_files
