SELECT repo_name,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN max(edition) = 'after' THEN 'inserted' ELSE 'deleted' END AS action,
    sum(side * coalesce(stars_count, 0))::BIGINT AS stars_change, sum(side * total_commits)::BIGINT AS commits_change,
    sum(side * distinct_committers)::BIGINT AS committers_change, sum(side * total_prs)::BIGINT AS prs_change,
    sum(side * merged_prs_count)::BIGINT AS merged_change, sum(side * open_prs_count)::BIGINT AS open_change
FROM (SELECT *, if(edition = 'after', 1, -1) AS side FROM overview_by_edition WHERE edition <> 'quarter')
GROUP BY repo_name
HAVING count(*) = count(DISTINCT (
    repo_id, stars_count, total_commits, distinct_committers, total_prs, merged_prs_count, open_prs_count,
    avg_pr_resolution_hours, attributes, commit_span
))
