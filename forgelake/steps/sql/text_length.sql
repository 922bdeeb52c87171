SELECT commit_sha, commit_message, commit_message_length FROM fct_commits
