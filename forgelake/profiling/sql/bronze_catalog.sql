SELECT table_name, unnest([1, 2, 3, 4])::BIGINT AS ordinal,
    unnest(['repo_name', 'ingested_at', 'raw_payload', 'ingestion_date']) AS column_name,
    unnest(['string', 'timestamp', 'string', 'date']) AS data_type,
    unnest([false, false, false, true]) AS is_nullable, total_rows
FROM table_row_counts
