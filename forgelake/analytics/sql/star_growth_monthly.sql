SELECT repo_name, month_start, stars_count, forks_count, lag(month_start) OVER by_month AS previous_month,
    stars_count - lag(stars_count) OVER by_month AS stars_gained,
    forks_count - lag(forks_count) OVER by_month AS forks_gained
FROM (
    SELECT DISTINCT ON (repo_name, month_start) *, date_trunc('month', staged_at)::DATE AS month_start
    FROM repository_states
    WHERE stars_count IS NOT NULL
    ORDER BY staged_at DESC
)
WINDOW by_month AS (PARTITION BY repo_name ORDER BY month_start)
