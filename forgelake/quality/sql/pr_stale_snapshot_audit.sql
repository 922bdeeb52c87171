SELECT pr_id, staged.repo_name, staged.state, staged.updated_at AS staged_updated_at,
    max(seen.updated_at) AS latest_updated_at, count(DISTINCT seen.updated_at) AS fresher_versions
FROM stg_pull_requests AS staged JOIN typed_pull_requests AS seen USING (pr_id)
WHERE seen.updated_at > staged.updated_at
GROUP BY ALL
