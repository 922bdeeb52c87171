SELECT repo_name,
    CASE WHEN max(edition) = 'after' THEN 'inserted' WHEN min(edition) = 'before' THEN 'deleted'
        WHEN count(DISTINCT (
            repo_id, full_name, owner_name, description, stars_count, forks_count, open_issues_count,
            primary_language, created_at, updated_at
        )) > 1 THEN 'updated'
        ELSE 'unchanged' END AS action,
    arg_max(repo_id, as_of) AS repo_id,
    max(stars_count) FILTER (edition = 'before') AS stars_before,
    max(stars_count) FILTER (edition = 'after') AS stars_after
FROM repositories_by_edition
WHERE edition <> 'quarter'
GROUP BY repo_name
