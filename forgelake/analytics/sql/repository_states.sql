-- What staging would hold of each repository for each load alone.
SELECT * FROM (SELECT DISTINCT ON (repo_name, staged_at) * FROM typed_repositories ORDER BY recency DESC)
WHERE repo_id IS NOT NULL
