SELECT repo_name, is_merged, n AS resolved_prs, sorted[(50 * n + 99) // 100] AS p50_hours,
    sorted[(90 * n + 99) // 100] AS p90_hours, sorted[(99 * n + 99) // 100] AS p99_hours, sorted[n] AS max_hours
FROM (
    SELECT repo_name, is_merged, count(*) AS n, list(hours ORDER BY hours) AS sorted
    FROM latest_pull_requests
    WHERE hours IS NOT NULL
    GROUP BY ALL
)
