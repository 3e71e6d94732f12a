-- The words of each document that lie in a window of a benchmark item, without any index.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, doc_id, item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT n, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts)
), windows AS (
    SELECT DISTINCT item_id, array_to_string(run, ' ') AS phrase, len(run) AS width
    FROM runs WHERE is_item AND (len(run) = 13 OR place = 1)
), phrases AS (
    SELECT n, place, array_to_string(run[1:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM runs WHERE NOT is_item)
), hits AS (
    SELECT n, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT n, item_id, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (phrase))
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (n) WHERE NOT is_item
