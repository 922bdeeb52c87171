SELECT repo_name, commit_date::DATE AS commit_day, count(DISTINCT commit_sha) AS commits,
    min(commit_date) AS first_commit_at, max(commit_date) AS last_commit_at
FROM typed_commits
WHERE commit_sha IS NOT NULL AND commit_date IS NOT NULL
GROUP BY ALL
