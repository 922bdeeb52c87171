-- The records that a load appends, without the payload text, whose formatting is free.
SELECT entity, repo_name, ingestion_date, if(entity = 'commits', {text sha}, {integer id}::VARCHAR) AS record_key
FROM (
    SELECT *, unnest(if(json_type(document) = 'ARRAY', document -> '$[*]', [document])) AS payload
    FROM landing_documents
    WHERE document IS NOT NULL
)
