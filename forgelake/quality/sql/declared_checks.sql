-- The checks of extra_checks.yml, each as its failures and the rows behind them.
WITH outcomes (model, column_name, check_name, failures, failing_rows) AS (
    SELECT 'dim_authors', 'author_email', 'unique', count(*), coalesce(sum(n), 0)
    FROM (SELECT count(author_email) AS n FROM dim_authors GROUP BY author_email HAVING n > 1)
    UNION ALL SELECT 'dim_repositories', 'repo_name', 'unique', count(*), coalesce(sum(n), 0)
    FROM (SELECT count(repo_name) AS n FROM dim_repositories GROUP BY repo_name HAVING n > 1)
    UNION ALL SELECT 'dim_repositories', 'primary_language', 'not_null', count(*), count(*)
    FROM dim_repositories WHERE primary_language IS NULL
    UNION ALL SELECT 'fct_commits', 'commit_date', 'not_null', count(*), count(*)
    FROM fct_commits WHERE commit_date IS NULL
    UNION ALL SELECT 'raw_commits', 'ingestion_date', 'not_null', count(*), count(*)
    FROM raw_commits WHERE ingestion_date IS NULL
    UNION ALL SELECT 'fct_commits', 'author_id', 'not_null', NULL, NULL
    UNION ALL SELECT 'fct_commits', 'commit_day_of_week', 'accepted_values', count(DISTINCT commit_day_of_week), count(*)
    FROM fct_commits WHERE commit_day_of_week NOT IN (2, 3, 4, 5, 6)
    UNION ALL SELECT 'fct_pull_requests', 'state', 'accepted_values', count(DISTINCT state), count(*)
    FROM fct_pull_requests WHERE state NOT IN ('open', 'closed', 'draft')
    UNION ALL SELECT 'fct_commits', 'author_name', 'relationships', count(author_name), count(author_name)
    FROM fct_commits WHERE author_name NOT IN (SELECT author_name FROM dim_authors)
    UNION ALL SELECT 'fct_pull_requests', 'author_username', 'relationships', count(author_username), count(author_username)
    FROM fct_pull_requests WHERE author_username NOT IN (SELECT author_name FROM dim_authors)
    UNION ALL SELECT 'raw_pull_requests', 'repo_name', 'relationships', count(repo_name), count(repo_name)
    FROM raw_pull_requests WHERE repo_name NOT IN (SELECT repo_name FROM dim_repositories)
)
SELECT * REPLACE (failing_rows::BIGINT AS failing_rows),
    CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status
FROM outcomes
