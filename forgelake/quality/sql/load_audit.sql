SELECT entity, count(file_path) AS files, count(*) FILTER (status = 'malformed') AS malformed_files,
    count(*) FILTER (status = 'empty') AS empty_files, coalesce(sum(records), 0)::BIGINT AS records,
    count(DISTINCT repo_name) AS repositories, count(DISTINCT ingestion_date) AS days
FROM (SELECT unnest(['repositories', 'commits', 'pull_requests']) AS entity) LEFT JOIN landing_scan USING (entity)
GROUP BY entity
