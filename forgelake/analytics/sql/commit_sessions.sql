WITH marked AS (
    SELECT *, made_at > lag(made_at) OVER (PARTITION BY author_name ORDER BY made_at) + INTERVAL 2 HOUR AS is_break
    FROM contributions
    WHERE is_commit AND made_at IS NOT NULL
)
SELECT author_name, min(made_at) AS session_start, max(made_at) AS session_end, count(*) AS commits,
    count(DISTINCT repo_name) AS repositories
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY author_name ORDER BY made_at) AS session_no FROM marked)
GROUP BY author_name, session_no
