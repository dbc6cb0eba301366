-- uses: document_words
WITH phrases AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS occurrences
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                 unnest(list_zip(words[1:-3], words[2:-2], words[3:])) AS phrase
          FROM document_words WHERE len(words) >= 3)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM phrases WHERE occurrences > 1)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(text, '[a-z]')) AS n_small_letters,
           len([word FOR word IN words IF regexp_matches(word, '[^0-9[:punct:]]')]) AS n_spelled
    FROM document_words LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND n_dup_lines <= greatest(2, 0.3::DOUBLE * len(lines))
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_symbols <= n_words
           AND n_spelled >= 0.8::DOUBLE * n_words
           AND n_capitals <= greatest(n_words, n_small_letters) AS kept
FROM measured
