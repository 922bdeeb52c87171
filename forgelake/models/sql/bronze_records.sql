-- Every bronze row with its parsed payload (null if invalid), its key, and what orders it among its key's rows.
WITH stacked AS (
    SELECT 'raw_repositories' AS table_name, * FROM raw_repositories
    UNION ALL SELECT 'raw_commits', * FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', * FROM raw_pull_requests
), opened AS (
    SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at),
        coalesce(json_type(try_cast(raw_payload AS JSON)) = 'VARCHAR', false) AS is_wrapped,
        if(is_wrapped, try_cast(raw_payload AS JSON) ->> '$', raw_payload) AS json_text,
        try_cast(json_text AS JSON) AS payload
    FROM stacked
)
SELECT *,
    if(table_name = 'raw_commits', {text sha}, {integer id}::VARCHAR) AS record_key,
    (ingested_at, coalesce(ingestion_date, DATE '-infinity'), repo_name, md5(raw_payload)) AS recency
FROM opened
