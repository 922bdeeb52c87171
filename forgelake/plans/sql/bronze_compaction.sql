SELECT table_name, ingested_at, count(*) AS rows_before, count(*) FILTER (copy_no = 1) AS rows_after
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, repo_name, raw_payload ORDER BY recency DESC) AS copy_no
    FROM bronze_records
)
GROUP BY ALL
