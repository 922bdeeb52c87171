WITH lives AS (
    SELECT repo_name, is_merged, date_trunc('week', created_at)::DATE AS began,
        if(hours IS NULL, NULL, date_trunc('week', greatest(created_at, coalesce(merged_at, closed_at))))::DATE AS ended
    FROM latest_pull_requests
    WHERE created_at IS NOT NULL
)
SELECT repo_name, week_start, count(*) FILTER (began = week_start) AS opened,
    count(*) FILTER (ended = week_start AND is_merged) AS merged,
    count(*) FILTER (ended = week_start AND NOT is_merged) AS closed_unmerged,
    count(*) FILTER (began <= week_start AND (ended IS NULL OR ended > week_start)) AS backlog
FROM (SELECT DISTINCT repo_name, unnest([began, ended]) AS week_start FROM lives) JOIN lives USING (repo_name)
WHERE week_start IS NOT NULL
GROUP BY ALL
