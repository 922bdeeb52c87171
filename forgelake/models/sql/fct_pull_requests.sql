SELECT pr_id, (SELECT repo_id FROM stg_repositories WHERE repo_name = fact.repo_name) AS repo_id,
    * EXCLUDE (pr_id, staged_at, recency, payload, hours), hours AS resolution_time_hours, staged_at
FROM latest_pull_requests AS fact
