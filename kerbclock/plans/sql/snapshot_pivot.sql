SELECT ${snapshot_columns} FROM (${snapshots})
