SELECT entity, repo_name, ingestion_date, count(*) AS records, count(DISTINCT record_key) AS distinct_keys
FROM landed_records
GROUP BY ALL
