SELECT CASE WHEN grouping(primary_language) = 0 THEN 'language' WHEN grouping(owner_name) = 0 THEN 'owner'
        ELSE 'total' END AS level,
    coalesce(primary_language, owner_name) AS group_name, count(*) AS repositories,
    coalesce(sum(stars_count), 0)::BIGINT AS stars, coalesce(sum(total_commits), 0)::BIGINT AS commits,
    coalesce(sum(total_prs), 0)::BIGINT AS prs, coalesce(sum(merged_prs_count), 0)::BIGINT AS merged_prs,
    merged_prs / nullif(prs, 0) AS merge_rate
FROM (SELECT DISTINCT ON (repo_id) * FROM mart_repository_overview ORDER BY repo_name DESC)
GROUP BY GROUPING SETS ((primary_language), (owner_name), ())
