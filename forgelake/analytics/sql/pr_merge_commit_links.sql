SELECT pr_id, pr.repo_name, merge_commit_sha,
    CASE WHEN merge_commit_sha IS NULL THEN 'no_sha' WHEN commit_sha IS NULL THEN 'not_loaded'
        WHEN pr.repo_name = stg_commits.repo_name THEN 'same_repository' ELSE 'other_repository' END AS link_status,
    author_name AS commit_author, commit_date
FROM (SELECT pr_id, repo_name, {text merge_commit_sha} AS merge_commit_sha FROM latest_pull_requests WHERE is_merged) AS pr
LEFT JOIN stg_commits ON commit_sha = merge_commit_sha
