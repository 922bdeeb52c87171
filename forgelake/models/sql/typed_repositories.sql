-- Every bronze repository row in the columns of its staging model.
SELECT {integer id} AS repo_id, repo_name, {text name} AS repository_name,
    coalesce({text full_name}, repo_name) AS full_name, coalesce({text owner.login}, 'Unknown') AS owner_name,
    {text description} AS description, {integer stargazers_count} AS stars_count,
    {integer forks_count} AS forks_count, {integer open_issues_count} AS open_issues_count,
    {text language} AS primary_language, {time created_at} AS created_at, {time updated_at} AS updated_at,
    ingested_at AS staged_at, recency
FROM bronze_records
WHERE table_name = 'raw_repositories'
