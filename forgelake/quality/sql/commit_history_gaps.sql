SELECT DISTINCT commit_sha, {text sha} AS parent_sha, repo_name, commit_date
FROM (SELECT commit_sha, repo_name, commit_date, unnest(payload -> '$.parents[*]') AS payload FROM latest_commits)
WHERE parent_sha NOT IN (SELECT commit_sha FROM latest_commits)
