SELECT *, regexp_replace(replace(repo_key, '.json', ''), '_', '/') AS loaded_name,
    loaded_name = repo_name AS round_trips, count(*) OVER (PARTITION BY repo_key) AS names_with_key
FROM (SELECT repo_name, count(*) AS entries, replace(repo_name, '/', '_') AS repo_key FROM tracked_repositories GROUP BY ALL)
