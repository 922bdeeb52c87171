-- Every API response with whether it can be landed, and whether it reports a spent quota.
SELECT entity, repo_name, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status_code,
    entity IN ('repositories', 'commits', 'pull_requests') AND status_code < 400 AND coalesce(json_valid(body), false)
        AS is_usable,
    status_code = 429 OR (status_code = 403 AND coalesce(body ILIKE '%rate limit%', false)) AS is_rate_limited
FROM api_responses
