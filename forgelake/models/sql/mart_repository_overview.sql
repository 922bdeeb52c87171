-- Without the time of the run. The mean is rounded half away from zero in whole numbers.
WITH facts AS (SELECT * FROM fct_commits UNION ALL BY NAME SELECT * FROM fct_pull_requests)
SELECT repo_id, dim.repo_name, full_name, owner_name, primary_language, stars_count, forks_count, open_issues_count,
    count(commit_sha) AS total_commits, count(DISTINCT author_name) AS distinct_committers,
    count(pr_id) AS total_prs, count(*) FILTER (is_merged) AS merged_prs_count,
    count(*) FILTER (state = 'open') AS open_prs_count,
    coalesce(
        (200 * sum(resolution_time_hours) + sign(sum(resolution_time_hours)) * count(resolution_time_hours))
        // (2 * count(resolution_time_hours)) / 100, 0
    ) AS avg_pr_resolution_hours,
    min(commit_date) AS earliest_commit, max(commit_date) AS latest_commit
FROM dim_repositories AS dim LEFT JOIN facts USING (repo_id)
GROUP BY ALL
