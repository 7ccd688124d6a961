WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i + 1 : i + 10], ' ')
                   FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
document_windows AS (
    SELECT id, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + n], ' ')
                   FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM item_windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + n)) AS place
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
