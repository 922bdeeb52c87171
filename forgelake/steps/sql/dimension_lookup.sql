SELECT commit_sha, repo_name, repo_id FROM fct_commits
