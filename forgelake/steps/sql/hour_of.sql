SELECT commit_sha, commit_date, commit_hour FROM fct_commits
