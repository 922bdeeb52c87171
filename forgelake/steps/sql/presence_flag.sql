SELECT repo_name, staged_at AS ingested_at, {text merged_at} AS written, is_merged FROM typed_pull_requests
