SELECT repo_name, ingested_at, (payload -> '$.topics')::VARCHAR AS topics
FROM bronze_records WHERE table_name = 'raw_repositories'
