SELECT entity, repo_name, '/repos/' || replace(url_encode(repo_name), '%2F', '/') || endpoint AS request_path,
    count(fetched_at) AS attempts, max(fetched_at) FILTER (is_usable) AS last_success_at,
    coalesce(max(fetched_at::DATE) FILTER (is_usable) < (SELECT max(fetched_at::DATE) FROM judged_responses), true)
        AS is_due
FROM (
    SELECT DISTINCT repo_name, unnest(['repositories', 'commits', 'pull_requests']) AS entity,
        unnest(['', '/commits?per_page=200', '/pulls?state=all&per_page=200']) AS endpoint
    FROM tracked_repositories
)
LEFT JOIN judged_responses USING (entity, repo_name)
GROUP BY entity, repo_name, endpoint
