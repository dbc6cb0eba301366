WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest([array_to_string(words[place:place + size - 1], ' ')
                                     FOR place IN range(1, len(words) - size + 2)]) AS phrase
          FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS rest
        ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
