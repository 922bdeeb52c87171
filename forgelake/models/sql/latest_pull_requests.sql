SELECT DISTINCT ON (pr_id) *, date_sub('hour', created_at, coalesce(merged_at, closed_at)) AS hours
FROM typed_pull_requests
WHERE pr_id IS NOT NULL
ORDER BY recency DESC
