-- The commits and pull requests of known authors.
SELECT true AS is_commit, repo_name, author_name, author_email, commit_date AS made_at
FROM stg_commits WHERE author_name <> 'Unknown Author'
UNION ALL
SELECT false, repo_name, author_username, NULL, created_at
FROM stg_pull_requests WHERE author_username <> 'Unknown'
