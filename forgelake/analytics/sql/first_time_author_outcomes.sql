SELECT repo_name, is_first, count(*) AS prs, count(*) FILTER (is_merged) AS merged_prs,
    merged_prs / prs AS merge_rate, avg(hours) AS avg_resolution_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_name, author_username ORDER BY created_at, pr_id) = 1 AS is_first
    FROM latest_pull_requests
    WHERE created_at IS NOT NULL AND author_username <> 'Unknown'
)
GROUP BY repo_name, is_first
