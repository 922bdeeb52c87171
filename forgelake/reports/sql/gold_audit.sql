SELECT rank() OVER (ORDER BY stars_count DESC NULLS LAST) AS position, repo_name, primary_language, stars_count,
    total_commits, total_prs, merged_prs_count, avg_pr_resolution_hours
FROM mart_repository_overview
