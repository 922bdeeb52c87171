SELECT * EXCLUDE (recency)
FROM (SELECT DISTINCT ON (repo_name) * FROM typed_repositories ORDER BY recency DESC)
WHERE repo_id IS NOT NULL
