SELECT commit_sha, commit_message, left(commit_message, 40) AS message_preview FROM stg_commits
