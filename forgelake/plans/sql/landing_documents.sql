-- Every landing file with its place and its parsed body; those are null for a path that names no document.
WITH split AS (
    SELECT file_path, body, regexp_extract(
        file_path, '^data/raw/(repositories|commits|pull_requests)/([^/]+)/([^/]*)\.json$', ['entity', 'folder', 'key']
    ) AS part
    FROM landing_files
)
SELECT file_path, nullif(part.entity, '') AS entity,
    try_cast(regexp_extract(part.folder, '^ingestion_date=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS ingestion_date,
    if(entity IS NULL, NULL, part.key) AS repo_key,
    regexp_replace(replace(repo_key || '.json', '.json', ''), '_', '/') AS repo_name,
    if(entity IS NULL, NULL, try_cast(body AS JSON)) AS document,
    if(json_type(document) <> 'ARRAY', 1, json_array_length(document))::BIGINT AS records,
    strlen(body) AS size_bytes
FROM split
