WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
), items AS (
    SELECT item_id, words, least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
), wanted AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS following_words
    FROM words
), offered AS (
    SELECT doc_id, place, size, array_to_string(following_words[1:size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON size <= len(following_words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM offered JOIN wanted USING (size, passage)
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
