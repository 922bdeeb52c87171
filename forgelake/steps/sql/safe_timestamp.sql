SELECT repo_name, staged_at AS ingested_at, {text commit.author.date} AS written, commit_date FROM typed_commits
