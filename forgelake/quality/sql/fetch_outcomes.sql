SELECT entity, fetched_at::DATE AS fetch_day, count(*) AS requests,
    count(*) FILTER (is_usable) AS usable,
    count(*) FILTER (is_rate_limited) AS rate_limited,
    count(*) FILTER (status_code = 404) AS not_found,
    count(*) FILTER (status_code >= 400 AND status_code <> 404 AND NOT is_rate_limited) AS other_errors,
    count(*) FILTER (status_code < 400 AND NOT is_usable) AS unusable_bodies,
    count(DISTINCT repo_name) AS repositories,
    count(DISTINCT repo_name) - count(DISTINCT repo_name) FILTER (is_usable) AS unanswered_repositories
FROM judged_responses
GROUP BY ALL
