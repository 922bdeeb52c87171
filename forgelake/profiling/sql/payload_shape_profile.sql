SELECT table_name, is_wrapped, coalesce(root.kind, 'invalid') AS root_type,
    if(root.kind = 'array', json_array_length(payload), NULL)::BIGINT AS array_length,
    item.kind AS first_item_type, count(*) AS row_count
FROM bronze_records
LEFT JOIN json_kinds AS root ON root.type_name = json_type(payload)
LEFT JOIN json_kinds AS item ON item.type_name = json_type(payload, '$[0]')
GROUP BY ALL
