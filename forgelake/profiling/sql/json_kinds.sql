-- The names that the profiles give to DuckDB's JSON types.
SELECT unnest(['OBJECT', 'ARRAY', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL']) AS type_name,
    unnest(['object', 'array', 'string', 'number', 'number', 'number', 'boolean', 'null']) AS kind
