SELECT file_path, entity, ingestion_date, repo_name,
    CASE WHEN entity IS NULL THEN 'ignored' WHEN document IS NULL THEN 'malformed'
        WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
    records, size_bytes
FROM landing_documents
