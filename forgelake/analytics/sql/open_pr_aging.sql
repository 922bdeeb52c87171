SELECT repo_name, count(*) AS open_prs, count(*) FILTER (age < 7) AS under_7_days,
    count(*) FILTER (age BETWEEN 7 AND 29) AS days_7_to_29, count(*) FILTER (age BETWEEN 30 AND 89) AS days_30_to_89,
    count(*) FILTER (age >= 90) AS days_90_plus, count(*) FILTER (age IS NULL) AS unknown_age,
    first(pr_id ORDER BY created_at, pr_id) FILTER (age IS NOT NULL) AS oldest_pr_id, max(age) AS oldest_age_days
FROM (
    SELECT *, date_sub('day', created_at, (SELECT max(staged_at) FROM typed_pull_requests)) AS age
    FROM stg_pull_requests
    WHERE state = 'open'
)
GROUP BY repo_name
