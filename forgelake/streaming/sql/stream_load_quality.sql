SELECT table_name, ingested_at::DATE AS load_day, count(*) AS total_rows, count(*) - count(payload) AS invalid_rows,
    count(payload) - count(record_key) AS keyless_rows, count(*) - count(record_key) > 0.03 * count(*) AS alert
FROM bronze_records
GROUP BY ALL
