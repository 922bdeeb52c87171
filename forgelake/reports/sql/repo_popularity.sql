SELECT repo_name, primary_language, stars_count, forks_count,
    if(stars_count IS NULL, NULL, rank() OVER (ORDER BY stars_count DESC NULLS LAST)) AS star_rank,
    if(forks_count IS NULL, NULL, rank() OVER (ORDER BY forks_count DESC NULLS LAST)) AS fork_rank,
    forks_count / nullif(stars_count, 0) AS forks_per_star
FROM dim_repositories
