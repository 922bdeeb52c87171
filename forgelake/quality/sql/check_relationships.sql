SELECT if(pr_id IS NULL, 'fct_commits', 'fct_pull_requests') AS model, coalesce(commit_sha, pr_id::VARCHAR) AS row_key,
    repo_id, repo_name
FROM facts_by_edition ANTI JOIN dim_repositories USING (repo_id)
WHERE edition = 'before' AND repo_id IS NOT NULL
