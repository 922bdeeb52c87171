WITH forms AS (
    SELECT 'raw_commits' AS table_name, commit_sha AS record_key, staged_at AS ingested_at, to_json(form) AS form
    FROM (SELECT * EXCLUDE (recency, payload) FROM typed_commits) AS form
    UNION ALL
    SELECT 'raw_pull_requests', pr_id::VARCHAR, staged_at, to_json(form)
    FROM (SELECT * EXCLUDE (recency, payload) FROM typed_pull_requests) AS form
)
SELECT table_name, record_key, ingested_at, count(*) AS tied_rows, count(DISTINCT form) AS versions
FROM (SELECT * FROM forms QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY table_name, record_key))
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING versions > 1
