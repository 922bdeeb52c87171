SELECT response_id, repo_name, replace(repo_name, '/', '_') AS repo_key,
    regexp_replace(replace(repo_key, '.json', ''), '_', '/') AS loaded_name
FROM api_responses
