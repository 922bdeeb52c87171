WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT author_name, date_trunc('month', min(made_at))::DATE AS cohort_month FROM contributions GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, made_at) AS months_since,
    count(DISTINCT author_name) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM contributions JOIN cohorts USING (author_name)
WHERE made_at IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
