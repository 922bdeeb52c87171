WITH RECURSIVE links AS (
    SELECT DISTINCT a.repo_name AS near, b.repo_name AS far
    FROM commit_listings AS a JOIN commit_listings AS b USING (commit_sha)
), reach AS (
    SELECT near AS repo_name, far AS relative FROM links
    UNION SELECT repo_name, far FROM reach JOIN links ON near = relative
)
SELECT reach.repo_name, min(relative) AS family_name, count(DISTINCT relative) AS family_size,
    count(DISTINCT commit_sha) AS family_commits, count(*) FILTER (relative = reach.repo_name) AS own_commits
FROM reach JOIN commit_listings ON commit_listings.repo_name = relative
GROUP BY ALL
