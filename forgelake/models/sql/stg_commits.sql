SELECT * EXCLUDE (recency, payload) FROM latest_commits
