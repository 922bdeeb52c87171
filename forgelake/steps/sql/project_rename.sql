SELECT * EXCLUDE (recency, payload) FROM typed_pull_requests
