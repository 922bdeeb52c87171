SELECT repo_name, row_number() OVER by_load AS version, repo_id, owner_name, description, primary_language,
    staged_at AS valid_from, lead(staged_at) OVER by_load AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, (repo_id, owner_name, description, primary_language) AS tracked
    FROM repository_states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY repo_name ORDER BY staged_at)
)
WINDOW by_load AS (PARTITION BY repo_name ORDER BY staged_at)
