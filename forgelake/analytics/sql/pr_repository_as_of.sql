SELECT DISTINCT ON (pr_id) pr_id, pr.repo_name, pr.created_at, known.staged_at AS snapshot_at, stars_count,
    open_issues_count
FROM stg_pull_requests AS pr
LEFT JOIN repository_states AS known ON known.repo_name = pr.repo_name AND known.staged_at <= pr.created_at
ORDER BY snapshot_at DESC
