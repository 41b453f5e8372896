WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
), item_windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), doc_windows AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
), covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + sizes.size)) AS place
    FROM doc_windows CROSS JOIN (SELECT DISTINCT size FROM items) sizes
    JOIN item_windows ON phrase = ahead[1:sizes.size] AND item_windows.size = sizes.size
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= any_value(n_words) AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
