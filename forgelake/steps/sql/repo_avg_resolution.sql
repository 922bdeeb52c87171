SELECT repo_id, n AS resolved_prs, (200 * hours + sign(hours) * n) // (2 * n) / 100 AS avg_pr_resolution_hours
FROM (
    SELECT repo_id, count(resolution_time_hours) AS n, sum(resolution_time_hours) AS hours
    FROM fct_pull_requests GROUP BY ALL
)
