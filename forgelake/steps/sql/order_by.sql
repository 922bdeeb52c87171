SELECT * FROM dim_repositories ORDER BY stars_count DESC NULLS LAST, repo_name
