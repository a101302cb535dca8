-- The columns of license_scan that need no template.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS parts
    FROM documents
),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) - 1 AS place FROM split),
places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER in_text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER in_text = 'public' AND lead(word, 2) OVER in_text = 'license'
            THEN 'gpl'
    END AS label
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(parts)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
