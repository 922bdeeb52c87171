SELECT DISTINCT repo_name, commit_sha FROM typed_commits WHERE commit_sha IS NOT NULL
