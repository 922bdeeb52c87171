SELECT repo_name, row_number() OVER (PARTITION BY repo_name ORDER BY count(*) DESC, author_name) AS position,
    author_name, count(*) FILTER (is_commit) AS commits, count(*) FILTER (NOT is_commit) AS prs,
    count(*) AS contributions, count(*) / sum(count(*)) OVER (PARTITION BY repo_name) AS repo_share
FROM contributions
GROUP BY repo_name, author_name
QUALIFY position <= 5
