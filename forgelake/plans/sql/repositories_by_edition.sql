SELECT * FROM (
    SELECT DISTINCT ON (as_of, repo_name) *
    FROM typed_repositories JOIN editions ON staged_at < as_of
    ORDER BY recency DESC
)
WHERE repo_id IS NOT NULL
