WITH due_runs AS (SELECT * FROM (${gate_decisions}) WHERE decision = 'run'),
envelopes AS (WITH poll_runs AS (FROM due_runs) SELECT * FROM (${landed_envelopes})),
poll_files AS (
    SELECT bus_stop_code || '/' || source_file AS file_path, NULL AS modified_at, envelope AS content
    FROM envelopes
)
SELECT * FROM (${raw_folder_kpis})
