-- The counts of the path probe, without its freely chosen example.
SELECT table_name, json_path, count(payload ->> ('$.' || json_path)) AS present_rows, total_rows
FROM (SELECT *, unnest(['commit.author', 'user.login']) AS json_path FROM table_row_counts)
LEFT JOIN bronze_records USING (table_name)
GROUP BY ALL
