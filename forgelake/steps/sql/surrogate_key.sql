SELECT commit_sha, author_name, md5(author_name) AS author_id FROM stg_commits
