WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM texts
), passages AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
    QUALIFY place + 34 <= n_words
), repeats AS (
    SELECT row_no, place, true AS repeats FROM passages
    QUALIFY count(*) OVER (PARTITION BY passage) > 1
), kept_words AS (
    SELECT row_no, place, word FROM words LEFT JOIN repeats USING (row_no, place)
    QUALIFY count(repeats.repeats) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) = 0
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
