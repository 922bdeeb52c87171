WITH cells AS (
    SELECT 'stg_repositories' AS model, 'repo_id' AS column_name, list(repo_id::VARCHAR) AS cells FROM stg_repositories
    UNION ALL SELECT 'stg_repositories', 'full_name', list(full_name) FROM stg_repositories
    UNION ALL SELECT 'stg_commits', 'commit_sha', list(commit_sha) FROM stg_commits
    UNION ALL SELECT 'stg_commits', 'repo_name', list(repo_name) FROM stg_commits
    UNION ALL SELECT 'stg_pull_requests', 'pr_id', list(pr_id::VARCHAR) FROM stg_pull_requests
    UNION ALL SELECT 'stg_pull_requests', 'state', list(state) FROM stg_pull_requests
    UNION ALL SELECT 'dim_repositories', 'repo_id', list(repo_id::VARCHAR) FROM dim_repositories
    UNION ALL SELECT 'dim_authors', 'author_id', list(author_id) FROM dim_authors
    UNION ALL SELECT 'fct_commits', 'commit_sha', list(commit_sha) FROM fct_commits
    UNION ALL SELECT 'fct_commits', 'repo_id', list(repo_id::VARCHAR) FROM fct_commits
    UNION ALL SELECT 'fct_pull_requests', 'pr_id', list(pr_id::VARCHAR) FROM fct_pull_requests
    UNION ALL SELECT 'fct_pull_requests', 'repo_id', list(repo_id::VARCHAR) FROM fct_pull_requests
    UNION ALL SELECT 'mart_repository_overview', 'repo_id', list(repo_id::VARCHAR) FROM mart_repository_overview
), declared AS (
    SELECT *, unnest(CASE
        WHEN column_name = 'state' THEN ['accepted_values']
        WHEN column_name LIKE '%name' THEN ['not_null']
        WHEN model LIKE 'fct%' AND column_name = 'repo_id' THEN ['not_null', 'relationships']
        ELSE ['unique', 'not_null'] END) AS check_name
    FROM cells
), tallied AS (
    SELECT model, column_name, check_name, cell, count(*) AS n
    FROM (SELECT model, column_name, check_name, unnest(cells) AS cell FROM declared)
    GROUP BY ALL
)
SELECT model, column_name, check_name,
    coalesce(sum(CASE
        WHEN check_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        WHEN check_name = 'not_null' AND cell IS NULL THEN n
        WHEN check_name = 'accepted_values' AND cell NOT IN ('open', 'closed') THEN 1
        WHEN check_name = 'relationships' AND cell IS NOT NULL
            AND cell NOT IN (SELECT repo_id::VARCHAR FROM dim_repositories) THEN n END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT * EXCLUDE (cells) FROM declared) LEFT JOIN tallied USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
