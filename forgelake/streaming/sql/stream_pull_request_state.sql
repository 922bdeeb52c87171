SELECT * EXCLUDE (repo_id, pr_number, title, updated_at) FROM fct_pull_requests
