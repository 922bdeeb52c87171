WITH RECURSIVE members AS (
    SELECT row_number() OVER () AS row_no, table_name, ingested_at, []::VARCHAR[] AS path, payload AS member
    FROM bronze_records
    UNION ALL
    SELECT row_no, table_name, ingested_at, list_append(path, unnest(json_keys(member))), unnest(member -> '$.*')
    FROM members
    WHERE json_type(member) = 'OBJECT' AND len(path) < 3
)
SELECT table_name, array_to_string(path, '.') AS json_path, kind AS json_type, count(DISTINCT row_no) AS row_count,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(DISTINCT ingested_at) AS loads
FROM members JOIN json_kinds ON type_name = json_type(member)
WHERE len(path) > 0
GROUP BY ALL
