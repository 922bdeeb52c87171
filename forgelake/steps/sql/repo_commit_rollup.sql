SELECT repo_id, count(*) AS total_commits, count(DISTINCT author_name) AS distinct_committers,
    min(commit_date) AS earliest_commit, max(commit_date) AS latest_commit
FROM fct_commits GROUP BY ALL
