SELECT * FROM (
    SELECT {text author.login} AS account, repo_name, commit_date AS made_at FROM latest_commits
    UNION ALL SELECT {text user.login}, repo_name, created_at FROM latest_pull_requests
)
WHERE NOT ends_with(account, '[bot]')
