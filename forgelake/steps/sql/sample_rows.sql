SELECT * FROM stg_commits ORDER BY commit_sha LIMIT 3
