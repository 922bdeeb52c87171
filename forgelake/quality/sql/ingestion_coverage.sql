WITH names AS (
    SELECT repo_name, unnest(['repositories', 'commits', 'pull_requests']) AS entity,
        repo_name IN (SELECT loaded_name FROM repo_path_key_audit) AS is_tracked
    FROM (SELECT loaded_name AS repo_name FROM repo_path_key_audit UNION SELECT repo_name FROM bronze_records)
), loads AS (
    SELECT repo_name, table_name[5:] AS entity, count(*) AS n, max(ingested_at) AS last_ingested_at
    FROM bronze_records
    GROUP BY ALL
)
SELECT names.*, coalesce(n, 0) AS bronze_rows, last_ingested_at,
    CASE WHEN n IS NULL THEN 'missing'
        WHEN last_ingested_at < max(last_ingested_at) OVER () - INTERVAL 45 DAY THEN 'stale' ELSE 'fresh' END AS status
FROM names LEFT JOIN loads USING (repo_name, entity)
