SELECT repo_name, sum(n)::BIGINT AS commits, count(*) AS authors, max(n / total) AS top_author_share,
    count(*) FILTER (2 * (reached - n) < total) AS bus_factor, sum((n / total) ** 2) AS concentration
FROM (
    SELECT *, sum(n) OVER (PARTITION BY repo_name) AS total,
        sum(n) OVER (PARTITION BY repo_name ORDER BY n DESC, author_name) AS reached
    FROM human_commit_counts
)
GROUP BY repo_name
