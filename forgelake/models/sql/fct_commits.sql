SELECT commit_sha, (SELECT repo_id FROM stg_repositories WHERE repo_name = fact.repo_name) AS repo_id,
    repo_name, author_name, author_email, commit_date, commit_date::DATE AS commit_date_day,
    hour(commit_date) AS commit_hour, dayofweek(commit_date) + 1 AS commit_day_of_week,
    length(commit_message) AS commit_message_length, commit_message, staged_at
FROM stg_commits AS fact
