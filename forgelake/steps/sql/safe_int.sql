SELECT repo_name, ingested_at, {text stargazers_count} AS written, {integer stargazers_count} AS stars_count
FROM bronze_records WHERE table_name = 'raw_repositories'
