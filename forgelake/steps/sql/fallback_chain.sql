SELECT repo_name, staged_at AS ingested_at, {text commit.author.name} AS signed_name, {text author.login} AS login,
    author_name
FROM typed_commits
