SELECT pr_id, created_at, merged_at, closed_at, resolution_time_hours FROM fct_pull_requests
