SELECT repo_name, ingested_at, {text language} AS language, {text owner.login} AS owner_login
FROM bronze_records WHERE table_name = 'raw_repositories'
