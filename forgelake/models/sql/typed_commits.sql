-- Every bronze commit row in the columns of its staging model.
SELECT record_key AS commit_sha, repo_name,
    coalesce({text commit.author.name}, {text author.login}, 'Unknown Author') AS author_name,
    {text commit.author.email} AS author_email, {time commit.author.date} AS commit_date,
    {text commit.message} AS commit_message, ingested_at AS staged_at, recency, payload
FROM bronze_records
WHERE table_name = 'raw_commits'
