SELECT commit_sha, commit_date, commit_date_day FROM fct_commits
