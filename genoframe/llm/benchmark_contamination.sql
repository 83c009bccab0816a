-- Exact containment of every benchmark item in every document, for DuckDB.
WITH texts AS (
    SELECT DISTINCT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT DISTINCT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, md5(text) AS digest,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
),
shingled AS (
    SELECT is_item, id, digest,
           list_distinct([
               array_to_string(words[i:i + width - 1], ' ')
               FOR i IN range(1, len(words) - width + 2)
           ]) AS shingles
    FROM worded, range(1, 6) widths(width)
    WHERE NOT is_item OR width = least(len(words), 5)
),
shingles AS (
    SELECT is_item, id, digest, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
FROM shingles d JOIN shingles i USING (shingle)
WHERE i.is_item AND NOT d.is_item
GROUP BY d.id, d.digest, i.id, i.digest, i.size
HAVING 5 * count(*) >= 4 * i.size
