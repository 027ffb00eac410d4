-- Every document's measurements, the rules that it fails, and the verdicts of both policies.
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
word_counts AS (
    SELECT doc_id, sum(n) AS n_words, sum(n * length(word)) AS word_chars, max(n) AS n_top_word,
           sum(n * len(regexp_extract_all(word, '[#*$%&|<>]'))) AS n_symbols,
           sum(n * regexp_matches(word, '\pL')::INTEGER) AS n_letter_words,
           sum(n * regexp_full_match(word, '\P{Ll}*\p{Lu}\P{Ll}*')::INTEGER) AS n_upper_words
    FROM (SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL)
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, coalesce(COLUMNS('^(n_|word_chars)'), 0)::BIGINT
    FROM (SELECT doc_id FROM documents)
    LEFT JOIN word_counts USING (doc_id)
    LEFT JOIN repeats USING (doc_id)
    LEFT JOIN lines USING (doc_id)
),
ledger AS (
    SELECT *, (
        (n_words < 50)::INTEGER
        + 2 * (100 * n_repeat_words > 50 * n_words)::INTEGER
        + 4 * (100 * n_symbols > 25 * n_words)::INTEGER
        + 8 * (100 * n_letter_words < 70 * n_words)::INTEGER
        + 16 * (100 * n_upper_words > 50 * n_words)::INTEGER
        + 32 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INTEGER
        + 64 * (100 * n_dup_lines > 50 * n_lines)::INTEGER
        + 128 * (100 * n_top_word > 30 * n_words)::INTEGER
    )::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 != 0 AS base_failed, failure_bits = 0 AS kept, failure_bits,
       2 AS policy_version
FROM ledger
