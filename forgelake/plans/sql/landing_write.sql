SELECT DISTINCT ON (entity, ingestion_date, repo_key)
    entity, (fetched_at AT TIME ZONE 'UTC')::DATE AS ingestion_date, replace(repo_name, '/', '_') AS repo_key,
    response_id, if(json_type(body) = 'ARRAY', json_array_length(body), 1)::BIGINT AS records
FROM api_responses
WHERE entity IN ('repositories', 'commits', 'pull_requests') AND status_code < 400 AND json_valid(body)
ORDER BY fetched_at DESC, response_id DESC
