-- The links and connected groups of documents whose sets of 5-word shingles agree by 75% or more.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place + 4 <= n_words OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS n_common
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    WHERE own.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes AS own USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_common >= 75 * (own.n_shingles + other.n_shingles - n_common)
), reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other_id, reached_id FROM reached JOIN links USING (doc_id) WHERE reached_id < other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
