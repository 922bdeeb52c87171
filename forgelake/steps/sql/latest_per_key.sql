SELECT DISTINCT ON (repo_name) repo_name, ingested_at, ingestion_date, md5(raw_payload) AS payload_md5,
    {integer id} AS repo_id
FROM bronze_records WHERE table_name = 'raw_repositories'
ORDER BY recency DESC
