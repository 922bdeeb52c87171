WITH authors AS (
    SELECT edition, coalesce(author_name, author_username) AS name, count(commit_sha) AS commits, count(pr_id) AS prs,
        (max(author_email), min(commit_date), max(commit_date), min(created_at), max(created_at)) AS details
    FROM facts_by_edition
    WHERE edition <> 'quarter' AND (author_name <> 'Unknown Author' OR author_username <> 'Unknown')
    GROUP BY ALL
)
SELECT md5(name) AS author_id, name AS author_name,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN max(edition) = 'after' THEN 'inserted' ELSE 'deleted' END AS action,
    max(if(edition = 'before', commits, 0)) AS commits_before, max(if(edition = 'after', commits, 0)) AS commits_after,
    max(if(edition = 'before', prs, 0)) AS prs_before, max(if(edition = 'after', prs, 0)) AS prs_after
FROM authors
GROUP BY name
HAVING count(DISTINCT (commits, prs, details)) = count(*)
