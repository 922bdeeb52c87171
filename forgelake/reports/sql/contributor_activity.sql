SELECT author_name, total_commits, total_prs, total_contributions,
    rank() OVER (ORDER BY total_contributions DESC) AS activity_rank,
    total_contributions / sum(total_contributions) OVER () AS contribution_share
FROM dim_authors
