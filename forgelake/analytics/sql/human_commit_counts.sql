SELECT repo_name, author_name, count(*) AS n
FROM contributions
WHERE is_commit AND NOT ends_with(author_name, '[bot]')
GROUP BY ALL
