WITH snapshots AS (${snapshots})
SELECT * FROM (${scoring})
