SELECT 'stg_repositories' AS model, 'silver' AS layer, count(*) AS total_rows, count(DISTINCT repo_id) AS distinct_keys
FROM stg_repositories
UNION ALL SELECT 'stg_commits', 'silver', count(*), count(DISTINCT commit_sha) FROM stg_commits
UNION ALL SELECT 'stg_pull_requests', 'silver', count(*), count(DISTINCT pr_id) FROM stg_pull_requests
UNION ALL SELECT 'dim_repositories', 'gold', count(*), count(DISTINCT repo_id) FROM dim_repositories
UNION ALL SELECT 'dim_authors', 'gold', count(*), count(DISTINCT author_id) FROM dim_authors
UNION ALL SELECT 'fct_commits', 'gold', count(*), count(DISTINCT commit_sha) FROM fct_commits
UNION ALL SELECT 'fct_pull_requests', 'gold', count(*), count(DISTINCT pr_id) FROM fct_pull_requests
UNION ALL SELECT 'mart_repository_overview', 'gold', count(*), count(DISTINCT repo_id) FROM mart_repository_overview
