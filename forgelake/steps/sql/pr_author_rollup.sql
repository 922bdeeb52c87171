SELECT author_name, total_prs, first_pr_at, last_pr_at FROM dim_authors WHERE total_prs > 0
