-- No other checked column can be null.
SELECT 'fct_commits' AS model, 'repo_id' AS column_name, commit_sha AS row_key, repo_name
FROM fct_commits WHERE repo_id IS NULL
UNION ALL
SELECT 'fct_pull_requests', 'repo_id', pr_id::VARCHAR, repo_name FROM fct_pull_requests WHERE repo_id IS NULL
