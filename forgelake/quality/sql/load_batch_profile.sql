SELECT table_name, ingested_at, count(*) AS total_rows, count(DISTINCT repo_name) AS repositories,
    count(DISTINCT record_key) AS distinct_keys,
    count(DISTINCT record_key) FILTER (ingested_at = first_load) AS new_keys,
    count(DISTINCT record_key) FILTER (ingested_at > first_load) AS reloaded_keys
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY table_name, record_key) AS first_load FROM bronze_records)
GROUP BY ALL
