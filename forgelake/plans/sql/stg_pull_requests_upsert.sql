SELECT stg_pull_requests.*,
    CASE WHEN first_load >= '2024-12-01' THEN 'inserted' WHEN last_load >= '2024-12-01' THEN 'updated'
        ELSE 'kept' END AS action
FROM stg_pull_requests
JOIN (SELECT pr_id, min(staged_at) AS first_load, max(staged_at) AS last_load FROM typed_pull_requests GROUP BY ALL)
USING (pr_id)
