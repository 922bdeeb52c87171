WITH RECURSIVE arcs AS (
    SELECT ['author', author_name] AS source, ['repository', repo_name] AS target, n FROM human_commit_counts
    UNION ALL SELECT ['repository', repo_name], ['author', author_name], n FROM human_commit_counts
), shares AS (
    SELECT source, target, n / sum(n) OVER (PARTITION BY source) AS share, count(DISTINCT source) OVER () AS nodes
    FROM arcs
), scores AS (
    SELECT DISTINCT 0 AS iteration, source AS node, 1 / nodes AS score FROM shares
    UNION ALL
    SELECT iteration + 1, target, 0.15 / nodes + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = node
    WHERE iteration < 15
    GROUP BY iteration, target, nodes
)
SELECT node[1] AS node_type, node[2] AS node_name, score FROM scores WHERE iteration = 15
