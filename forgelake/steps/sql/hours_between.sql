SELECT pr_id, created_at, updated_at, date_sub('hour', created_at, updated_at) AS hours FROM stg_pull_requests
