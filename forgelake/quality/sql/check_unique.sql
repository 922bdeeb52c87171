SELECT relation, value, count(*) AS occurrences
FROM (
    SELECT table_name AS relation, record_key AS value FROM bronze_records WHERE table_name <> 'raw_repositories'
    UNION ALL SELECT 'stg_repositories', repo_id::VARCHAR FROM stg_repositories
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
