-- Each document's measurements and failure bits, from its words and lines as rows.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
word_figures AS (
    SELECT doc_id, sum(uses * length(word)) AS word_chars, max(uses) AS top_word_count,
           sum(uses * regexp_matches(word, '\pL')::INT) AS n_letter_words,
           sum(uses * (regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}'))::INT) AS n_upper_words
    FROM (SELECT doc_id, word, count(*) AS uses FROM words GROUP BY ALL)
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
),
line_figures AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echo_words,
           coalesce(COLUMNS(* EXCLUDE (doc_id, text, words)), 0)::BIGINT
    FROM split
    LEFT JOIN word_figures USING (doc_id)
    LEFT JOIN repeats USING (doc_id)
    LEFT JOIN line_figures USING (doc_id)
),
ledger AS (
    SELECT *, ((n_words < 20)::INT
               + 2 * (100 * n_repeat_words > 30 * n_words)::INT
               + 4 * (100 * n_symbols > 10 * n_words)::INT
               + 8 * (100 * n_dup_lines > 50 * n_lines)::INT
               + 16 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::INT
               + 32 * (100 * n_letter_words < 60 * n_words)::INT
               + 64 * (100 * n_upper_words > 60 * n_words)::INT
               + 128 * (100 * top_word_count > 40 * n_words)::INT
               + 256 * (100 * n_echo_words > 30 * n_words)::INT)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 != 0 AS base_failed,
       failure_bits = 0 AS kept, failure_bits, 2 AS policy_version
FROM ledger
