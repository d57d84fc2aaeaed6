WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS text_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([
               array_to_string(words[i:i + 9], ' ')
               FOR i IN range(1, greatest(len(words) - 8, 2))
           ]) AS run
    FROM split
    WHERE is_item AND len(words) > 0
),
document_runs AS (
    SELECT text_no, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([
               array_to_string(words[i:i + size - 1], ' ')
               FOR i IN range(1, len(words) - size + 2)
           ]) AS run
    FROM split, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT text_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word_no
        FROM document_runs JOIN item_windows USING (run)
    )
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated
FROM split LEFT JOIN hits USING (text_no)
WHERE NOT is_item
