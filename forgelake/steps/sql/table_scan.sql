SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_repositories
