SELECT author_name, author_email, nullif(total_commits, 0) AS total_commits, first_commit_at, last_commit_at,
    nullif(total_prs, 0) AS total_prs, first_pr_at, last_pr_at
FROM dim_authors
