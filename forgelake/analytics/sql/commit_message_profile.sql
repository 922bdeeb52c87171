SELECT repo_name, count(*) AS commits,
    count(*) FILTER (regexp_full_match(coalesce(commit_message, ''), '[ \t\r\n]*')) AS blank_messages,
    count(*) FILTER (contains(commit_message, chr(10))) AS multi_line_messages,
    avg(length(commit_message)) AS avg_length, quantile_disc(length(commit_message), 0.5) AS median_length,
    max(length(commit_message)) AS max_length
FROM stg_commits
GROUP BY repo_name
