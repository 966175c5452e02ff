SELECT * EXCLUDE (copies) FROM {{ingest_incremental_merge}}
