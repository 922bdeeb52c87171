SELECT *,
    if(resolved_prs = 0, NULL, rank() OVER (PARTITION BY resolved_prs = 0 ORDER BY avg_pr_resolution_hours)) AS speed_rank
FROM (
    SELECT repo_name, total_prs, merged_prs_count,
        (SELECT count(resolution_time_hours) FROM fct_pull_requests WHERE repo_id = overview.repo_id) AS resolved_prs,
        avg_pr_resolution_hours
    FROM mart_repository_overview AS overview
)
