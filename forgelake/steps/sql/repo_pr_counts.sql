SELECT repo_id, count(*) AS total_prs, count(*) FILTER (is_merged) AS merged_prs_count,
    count(*) FILTER (state = 'open') AS open_prs_count
FROM fct_pull_requests GROUP BY ALL
