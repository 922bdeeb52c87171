-- Without the time of the run.
SELECT md5(author_name) AS author_id, author_name, max(author_email) AS author_email,
    count(*) FILTER (is_commit) AS total_commits, count(*) FILTER (NOT is_commit) AS total_prs,
    count(*) AS total_contributions,
    min(made_at) FILTER (is_commit) AS first_commit_at, max(made_at) FILTER (is_commit) AS last_commit_at,
    min(made_at) FILTER (NOT is_commit) AS first_pr_at, max(made_at) FILTER (NOT is_commit) AS last_pr_at
FROM contributions
GROUP BY author_name
