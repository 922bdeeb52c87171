SELECT DISTINCT ON (commit_sha) * FROM typed_commits WHERE commit_sha IS NOT NULL ORDER BY recency DESC
