SELECT author_name, author_email, total_commits, first_commit_at, last_commit_at FROM dim_authors WHERE total_commits > 0
