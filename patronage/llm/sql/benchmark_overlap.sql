WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT
        item_id, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS span
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE doc_id IS NULL)
    WHERE size > 0
), doc_windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - size + 2)) AS first,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS span
    FROM split, (SELECT DISTINCT size FROM item_windows)
    WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
    FROM doc_windows JOIN item_windows USING (span)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
