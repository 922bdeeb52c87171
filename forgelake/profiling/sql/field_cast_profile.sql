WITH fields AS (
    SELECT 'raw_repositories' AS table_name,
        unnest(['id', 'stargazers_count', 'forks_count', 'open_issues_count', 'created_at', 'updated_at']) AS json_path
    UNION ALL SELECT 'raw_commits', 'commit.author.date'
    UNION ALL SELECT 'raw_pull_requests', unnest(['id', 'number', 'created_at', 'updated_at', 'closed_at', 'merged_at'])
), found AS (
    SELECT table_name, json_path, ingested_at, json_object('field', payload -> ('$.' || json_path)) AS payload
    FROM fields LEFT JOIN bronze_records USING (table_name)
), judged AS (
    SELECT *, if(json_path SIMILAR TO '.*(_at|date)', {time field} IS NOT NULL, {integer field} IS NOT NULL) AS is_valid
    FROM found
)
SELECT table_name, json_path, count(ingested_at) - count(payload ->> '$.field') AS absent_rows,
    count(payload ->> '$.field') - count({text field}) AS non_scalar_rows,
    count({text field}) FILTER (NOT is_valid) AS failed_rows, count(*) FILTER (is_valid) AS valid_rows
FROM judged
GROUP BY table_name, json_path
