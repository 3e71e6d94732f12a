-- Passages of 50 words or more that occur twice, found by comparing all windows as text.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS n, doc_id, body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS pieces
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS body FROM documents)
), words AS (
    SELECT n, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS place,
        len(pieces) AS total
    FROM texts
), windows AS (
    SELECT *, string_agg(regexp_extract(piece, '[^\x20\x09-\x0D]+'), ' ') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
), compared AS (
    SELECT n, place, piece,
        place + 50 <= total AND count(*) OVER (PARTITION BY passage) > 1 AS twice,
        place + 50 <= total AND row_number() OVER (PARTITION BY passage ORDER BY n, place) > 1 AS later
    FROM windows
), marked AS (
    SELECT n, place, piece, bool_or(twice) OVER w AS repeated, bool_or(later) OVER w AS removed
    FROM compared WINDOW w AS (PARTITION BY n ORDER BY place ROWS 49 PRECEDING)
), edges AS (
    SELECT *, repeated AND NOT lag(repeated, 1, false) OVER w AS opens,
        repeated AND NOT lead(repeated, 1, false) OVER w AS closes
    FROM marked WINDOW w AS (PARTITION BY n ORDER BY place)
), cut AS (
    SELECT n, count(*) FILTER (repeated) AS n_repeated, count(*) FILTER (removed) AS n_removed,
        string_agg(CASE WHEN opens THEN ',' || place WHEN closes THEN ':' || (place + 1) END, ''
            ORDER BY place) AS spans,
        string_agg(piece, '' ORDER BY place) FILTER (NOT removed) AS rest
    FROM edges GROUP BY n
)
SELECT d.doc_id, len(pieces) AS n_words, coalesce(n_repeated, 0) AS n_repeated_words,
    coalesce(n_removed, 0) AS n_removed_words, coalesce(ltrim(spans, ','), '') AS repeated_spans,
    concat(regexp_extract(body, '^[\x20\x09-\x0D]*'), rest) AS text,
    n_repeated_words > 0 AS has_repeats
FROM documents AS d
JOIN texts AS t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND coalesce(d.text, '') = body
LEFT JOIN cut USING (n)
