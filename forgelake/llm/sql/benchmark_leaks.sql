-- Every pair of a document and a benchmark item of whose distinct five-word shingles it holds at least half.
WITH worded AS (
    SELECT kind, id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark)
),
sets AS (
    SELECT kind, id, version,
        list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM worded
    WHERE len(words) > 0
),
shingled AS (SELECT kind, id, version, len(shingles) AS size, unnest(shingles) AS shingle FROM sets)
SELECT document.id AS doc_id, item.id AS item_id, item.size AS n_shingles, count(*) AS n_shared,
    count(*) / item.size AS containment
FROM shingled AS document JOIN shingled AS item USING (shingle)
WHERE document.kind = 'document' AND item.kind = 'item'
GROUP BY document.id, document.version, item.id, item.version, item.size
HAVING 2 * count(*) >= item.size
