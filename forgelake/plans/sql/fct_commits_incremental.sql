SELECT commit_date::DATE AS commit_date_day,
    count(*) FILTER (edition = 'before') AS commits_before, count(*) FILTER (edition = 'after') AS commits_after,
    count(*) FILTER (sides = 1) AS new_commits,
    count(*) FILTER (edition = 'after' AND repo_id IS NULL) AS orphans_after
FROM (
    SELECT *, count(*) OVER (PARTITION BY commit_sha) AS sides
    FROM facts_by_edition
    WHERE edition <> 'quarter' AND commit_sha IS NOT NULL
)
GROUP BY ALL
