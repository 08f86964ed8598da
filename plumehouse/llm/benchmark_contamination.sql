WITH items AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS length, words
    FROM (SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
          FROM benchmark)
    WHERE len(words) > 0
), texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT item_id, unnest([words[start:start + length - 1] FOR start IN range(1, len(words) - length + 2)]) AS passage
    FROM items
), places AS (
    SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([words[place:place + length - 1] FOR place IN range(1, len(words) - length + 2)]) AS passage
    FROM texts, (SELECT DISTINCT length FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM places JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
