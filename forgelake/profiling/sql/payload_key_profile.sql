SELECT table_name, scope, json_key, count(*) AS row_count
FROM (
    SELECT table_name, 'root' AS scope, unnest(json_keys(payload)) AS json_key FROM bronze_records
    UNION ALL SELECT table_name, 'first_item', unnest(json_keys(payload, '$[0]')) FROM bronze_records
    UNION ALL SELECT table_name, 'commit', unnest(json_keys(payload, '$.commit')) FROM bronze_records
)
GROUP BY ALL
