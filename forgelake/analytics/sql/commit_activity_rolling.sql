WITH dated AS (SELECT repo_name, author_name, commit_date::DATE AS day FROM stg_commits WHERE commit_date IS NOT NULL)
SELECT repo_name, commit_day, count(*) FILTER (day = commit_day) AS commits,
    count(*) FILTER (day > commit_day - 7) AS commits_7d, count(*) AS commits_28d,
    count(DISTINCT author_name) AS authors_28d
FROM (SELECT DISTINCT repo_name, day AS commit_day FROM dated) JOIN dated USING (repo_name)
WHERE day BETWEEN commit_day - 27 AND commit_day
GROUP BY ALL
