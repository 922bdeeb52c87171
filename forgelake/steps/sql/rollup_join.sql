SELECT repo_name, total_commits, total_prs, avg_pr_resolution_hours
FROM dim_repositories
LEFT JOIN repo_commit_rollup USING (repo_id)
LEFT JOIN repo_pr_counts USING (repo_id)
LEFT JOIN repo_avg_resolution USING (repo_id)
