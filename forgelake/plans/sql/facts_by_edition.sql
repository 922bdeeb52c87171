-- Commits and pull requests as each edition stages them, with the repository id that it gives them.
WITH snapshots AS (
    SELECT * FROM typed_commits WHERE commit_sha IS NOT NULL
    UNION ALL BY NAME SELECT * FROM typed_pull_requests WHERE pr_id IS NOT NULL
), staged AS (
    SELECT DISTINCT ON (as_of, commit_sha, pr_id) * EXCLUDE (payload)
    FROM snapshots JOIN editions ON staged_at < as_of
    ORDER BY recency DESC
)
SELECT staged.*, repo_id, date_sub('hour', staged.created_at, coalesce(merged_at, closed_at)) AS hours
FROM staged LEFT JOIN repositories_by_edition USING (as_of, repo_name)
