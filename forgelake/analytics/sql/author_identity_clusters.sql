WITH RECURSIVE signatures AS (
    SELECT DISTINCT author_name, {text author.login} AS login,
        translate(trim(author_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM latest_commits
    WHERE author_name NOT IN ('', 'Unknown Author')
), links AS (
    SELECT a.author_name AS near, b.author_name AS far
    FROM signatures AS a JOIN signatures AS b USING (email)
    WHERE email <> '' AND email NOT LIKE 'root@%' AND email NOT LIKE 'nobody@%'
    UNION SELECT unnest([author_name, login]), unnest([login, author_name]) FROM signatures WHERE login <> ''
), reach AS (
    SELECT author_name, author_name AS other FROM dim_authors
    UNION SELECT author_name, far FROM reach JOIN links ON near = other
)
SELECT reach.author_name, min(other) AS identity_name, count(*) AS identity_names,
    sum(total_contributions)::BIGINT AS identity_contributions
FROM reach JOIN dim_authors ON dim_authors.author_name = other
GROUP BY ALL
