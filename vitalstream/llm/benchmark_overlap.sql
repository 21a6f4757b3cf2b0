WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
phrases AS (
    SELECT is_item, id, row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
    FROM texts, (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item)
    WHERE width > 0 AND (NOT is_item OR width = least(len(words), 13))
),
hit_words AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM phrases d JOIN phrases i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
