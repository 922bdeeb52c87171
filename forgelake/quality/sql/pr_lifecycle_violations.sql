SELECT * FROM (
    SELECT pr_id, unnest([
        if(created_at IS NULL, 'no_created_at', NULL),
        if(coalesce(merged_at, closed_at) < created_at, 'resolved_before_created', NULL),
        if(is_merged AND merged_at IS NULL, 'merged_without_time', NULL),
        if(state = 'closed' AND closed_at IS NULL, 'closed_without_time', NULL),
        if(state = 'open' AND (is_merged OR closed_at IS NOT NULL), 'open_but_resolved', NULL)
    ]) AS rule, repo_name
    FROM stg_pull_requests
)
WHERE rule IS NOT NULL
