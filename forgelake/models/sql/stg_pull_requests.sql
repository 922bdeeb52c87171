SELECT * EXCLUDE (recency, payload, hours) FROM latest_pull_requests
