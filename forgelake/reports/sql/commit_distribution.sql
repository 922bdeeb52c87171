SELECT repo_name, commit_day_of_week, commit_hour, count(*) AS commits,
    count(*) / sum(count(*)) OVER (PARTITION BY repo_name) AS repo_share
FROM fct_commits
WHERE commit_date IS NOT NULL
GROUP BY repo_name, commit_day_of_week, commit_hour
