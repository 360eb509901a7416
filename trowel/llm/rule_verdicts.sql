-- Each document's word counts, whether it breaks a fatal rule, and whether it is kept once its host has been judged.
WITH cut AS (
    SELECT doc_id, text,
        nullif(regexp_extract(lower(trim(source)), '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)', 1), '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, position, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM cut, unnest(words) WITH ORDINALITY AS numbered (word, position)
    WINDOW later AS (PARTITION BY doc_id ORDER BY position)
),
repeats AS (
    SELECT doc_id, count(DISTINCT position + shift) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
        range(3) AS shifts (shift)
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, host, text, len(words) AS n_words,
        length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words
    FROM cut LEFT JOIN repeats USING (doc_id)
),
rates AS (
    SELECT host, rule, max_rate, count(*) AS n, count(*) FILTER (broken) AS failed
    FROM (SELECT DISTINCT * EXCLUDE (doc_id) FROM counted WHERE host IS NOT NULL), LATERAL (VALUES
        ('short', n_words < 50, 0.8),
        ('repetitive', 2 * n_repeat_words > n_words, 0.5),
        ('word_length', word_chars < 3 * n_words OR word_chars > 10 * n_words, 0.5),
        ('symbols', 10 * n_symbols > n_words, 0.5),
        ('repeated_lines', 10 * n_dup_lines > 3 * n_lines, 0.5)
    ) AS rules (rule, broken, max_rate)
    GROUP BY ALL
),
priors AS (
    SELECT rule, avg(failed / n) AS mean,
        (var_samp(failed / n) / nullif(mean * (1 - mean), 0) - avg(1 / n)) / nullif(1 - avg(1 / n), 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM rates GROUP BY rule
),
blocked AS (
    SELECT host
    FROM (SELECT *, (failed + mean * strength) / (n + strength) AS shrunk FROM rates JOIN priors USING (rule))
    WHERE shrunk > max_rate AND shrunk > mean + 2 * sqrt(shrunk * (1 - shrunk) / (n + strength + 1))
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND NOT coalesce(host IN (SELECT host FROM blocked), FALSE) AS kept,
    host, coalesce(host IN (SELECT host FROM blocked), FALSE) AS host_blocked
FROM counted
