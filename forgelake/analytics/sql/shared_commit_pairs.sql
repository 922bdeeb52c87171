SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_commits,
    count(*) FILTER (stg_commits.repo_name = a.repo_name) AS credited_a,
    count(*) FILTER (stg_commits.repo_name = b.repo_name) AS credited_b
FROM commit_listings AS a JOIN commit_listings AS b USING (commit_sha) JOIN stg_commits USING (commit_sha)
WHERE a.repo_name < b.repo_name
GROUP BY ALL
