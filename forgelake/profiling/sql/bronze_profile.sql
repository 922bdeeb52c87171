SELECT table_name, count(ingested_at) AS total_rows,
    count(ingested_at) FILTER (raw_payload IS NULL) AS null_payload_rows, count(DISTINCT repo_name) AS unique_repos
FROM (SELECT unnest(['raw_repositories', 'raw_commits', 'raw_pull_requests']) AS table_name)
LEFT JOIN bronze_records USING (table_name)
GROUP BY table_name
