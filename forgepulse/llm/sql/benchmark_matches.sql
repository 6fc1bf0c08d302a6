WITH terms AS MATERIALIZED (
    SELECT is_item, row_no, id, term, count(*) AS tf
    FROM (
        SELECT is_item, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (
            SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text
            FROM documents
            UNION ALL
            SELECT true, row_number() OVER (), item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS all_terms FROM terms WHERE NOT is_item
), postings AS (
    SELECT row_no, id, term, tf,
           25 + 75 * sum(tf) OVER (PARTITION BY row_no) * documents // all_terms AS m,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))
               ::BIGINT AS weight
    FROM terms, corpus
    WHERE NOT is_item
), scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, postings.id AS doc_id,
           sum(item.tf * weight * (1000000000 * postings.tf // (1000 * postings.tf + 8 * m)))
               ::BIGINT AS score
    FROM terms AS item JOIN postings USING (term)
    WHERE item.is_item AND postings.id IS NOT NULL
    GROUP BY item.row_no, item.id, postings.row_no, postings.id
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
