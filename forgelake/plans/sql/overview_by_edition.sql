SELECT as_of, dim.edition, dim.repo_name, repo_id, stars_count,
    count(commit_sha) AS total_commits, count(DISTINCT author_name) AS distinct_committers,
    count(pr_id) AS total_prs, count(*) FILTER (is_merged) AS merged_prs_count,
    count(*) FILTER (state = 'open') AS open_prs_count,
    coalesce((200 * sum(hours) + sign(sum(hours)) * count(hours)) // (2 * count(hours)) / 100, 0)
        AS avg_pr_resolution_hours,
    (full_name, owner_name, primary_language, forks_count, open_issues_count) AS attributes,
    (min(commit_date), max(commit_date)) AS commit_span
FROM repositories_by_edition AS dim LEFT JOIN facts_by_edition USING (as_of, repo_id)
GROUP BY ALL
