SELECT state, count(*) AS pull_requests, count(DISTINCT repo_name) AS repositories
FROM stg_pull_requests
WHERE state NOT IN ('open', 'closed')
GROUP BY state
