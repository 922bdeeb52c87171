SELECT commit_sha, author_name FROM stg_commits WHERE author_name <> 'Unknown Author'
