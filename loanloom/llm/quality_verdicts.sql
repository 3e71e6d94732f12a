-- Each document's quality signals and the verdict on its host, under the default rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        nullif(regexp_extract(lower(trim(source)),
            '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)', 1), '') AS host
    FROM documents
), windows AS (
    SELECT n, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY n ORDER BY place)
), repeated AS (
    SELECT n, place FROM windows WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY n, triple) > 1
), covered AS (
    SELECT n, count(DISTINCT word) AS repeats
    FROM (SELECT n, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY n
), checked AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM texts LEFT JOIN covered USING (n)
), hosts AS (
    SELECT host, count(*) AS seen, count_if(failed) AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT *, avg(failures / seen) OVER () AS mean, var_samp(failures / seen) OVER () AS spread,
        avg(1 / seen) OVER () AS noise
    FROM hosts
), shrunk AS (
    SELECT host,
        CASE WHEN spread > 0 AND noise < 1
            THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) ELSE 0 END AS correlation,
        greatest(2, 1 / greatest(correlation, 1 / 1000001) - 1) AS weight,
        (failures + mean * weight) / (seen + weight) AS rate,
        rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (seen + weight + 1)) > mean AS rejected
    FROM prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND rejected IS NOT TRUE AS kept,
    host, rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN shrunk USING (host)
