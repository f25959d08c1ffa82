WITH named AS (
    SELECT *, regexp_extract(split_part(file_path, '/', -1), '^\d{4}-\d\d-\d\d') AS day
    FROM poll_files
    WHERE ends_with(file_path, '.json')
), chosen AS (
    SELECT * FROM named WHERE day = (SELECT max(TRY_CAST(day AS DATE))::VARCHAR FROM named)
)
SELECT * FROM (WITH poll_files AS (FROM chosen) SELECT * FROM (${raw_folder_kpis}))
