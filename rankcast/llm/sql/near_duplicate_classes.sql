-- uses: placed_words
WITH RECURSIVE shingles AS (
    SELECT doc_id, translate(coalesce(shingle, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS shingle, count(*) AS weight
    FROM documents LEFT JOIN (
        SELECT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed_words QUALIFY place <= greatest(n_words - 4, 1)
    ) USING (doc_id)
    GROUP BY 1, 2
), weighed AS (
    SELECT *, sum(weight) OVER (PARTITION BY doc_id) AS mass FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM weighed a JOIN weighed b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.mass, b.mass
    -- shared / (a.mass + b.mass - shared) >= 0.8, in whole numbers
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.mass + b.mass)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT there, origin FROM reached JOIN links ON doc_id = here
)
SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id
