SELECT repo_name, ingested_at, is_wrapped, json_text FROM bronze_records WHERE table_name = 'raw_repositories'
