SELECT ingested_at, count(*) AS total_rows
FROM (
    SELECT ingested_at FROM bronze_records WHERE table_name = 'raw_commits'
    UNION ALL SELECT TIMESTAMP '2025-01-03' FROM landed_records WHERE entity = 'commits'
)
GROUP BY ALL
