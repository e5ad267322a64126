WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND words != []),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[place:place + width - 1], ' ')
                FOR place IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)),
hits AS (
    SELECT doc.id AS doc_id, item.id::varchar AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM (FROM windows WHERE NOT is_item) doc JOIN (FROM windows WHERE is_item) item USING (phrase)),
counted AS (
    SELECT doc_id AS id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN counted USING (id) WHERE NOT is_item
