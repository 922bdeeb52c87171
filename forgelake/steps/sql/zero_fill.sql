SELECT repo_name, total_commits, total_prs, avg_pr_resolution_hours FROM mart_repository_overview
