SELECT table_name, repo_name, count(*) AS bronze_rows, count(*) - count(record_key) AS keyless_rows,
    count(record_key) FILTER (place > 1) AS superseded_rows, count(record_key) FILTER (place = 1) AS staged_rows,
    count(record_key) FILTER (place = 1 AND repo_name NOT IN (SELECT repo_name FROM stg_repositories)) AS orphan_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, record_key ORDER BY recency DESC) AS place
    FROM bronze_records
    WHERE table_name <> 'raw_repositories'
)
GROUP BY table_name, repo_name
