SELECT * FROM {snapshot_backfill}
