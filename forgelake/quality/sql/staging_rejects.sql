SELECT table_name, repo_name, ingested_at,
    CASE WHEN payload IS NULL THEN 'invalid_json' WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN (payload ->> if(table_name = 'raw_commits', '$.sha', '$.id')) IS NULL THEN 'missing_key'
        ELSE 'bad_key' END AS reason,
    raw_payload
FROM bronze_records
WHERE record_key IS NULL
