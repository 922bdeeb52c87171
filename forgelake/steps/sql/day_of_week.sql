SELECT commit_sha, commit_date, commit_day_of_week FROM fct_commits
