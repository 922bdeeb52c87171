WITH per_load AS (
    SELECT DISTINCT ON (pr_id, staged_at) pr_id, staged_at AS observed_at,
        CASE WHEN is_merged THEN 'merged' WHEN state IN ('open', 'closed') THEN state ELSE 'other' END AS to_status
    FROM typed_pull_requests
    WHERE pr_id IS NOT NULL
    ORDER BY recency DESC
)
SELECT pr_id, row_number() OVER (PARTITION BY pr_id ORDER BY observed_at) AS change_no, from_status, to_status,
    observed_at
FROM (SELECT *, lag(to_status) OVER (PARTITION BY pr_id ORDER BY observed_at) AS from_status FROM per_load)
WHERE from_status IS DISTINCT FROM to_status
