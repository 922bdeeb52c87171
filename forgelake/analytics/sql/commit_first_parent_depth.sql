WITH RECURSIVE links AS (
    SELECT commit_sha, repo_name, {text parents[0].sha} AS parent FROM latest_commits
), placed AS (
    SELECT commit_sha, commit_sha AS root_sha, 0::BIGINT AS depth, parent IS NULL AS is_complete
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT commit_sha FROM links)
    UNION ALL
    SELECT links.commit_sha, root_sha, depth + 1, is_complete FROM placed JOIN links ON parent = placed.commit_sha
)
SELECT * EXCLUDE (parent) FROM links LEFT JOIN placed USING (commit_sha)
