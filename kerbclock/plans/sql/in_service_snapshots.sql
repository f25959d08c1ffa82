SELECT ${snapshot_columns} FROM (${gated_snapshots}) WHERE in_service
