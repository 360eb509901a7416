-- The distances between the sources of each language and each source's ten most distinctive terms, term by term.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 10
),
in_language AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept
),
sources AS (SELECT DISTINCT lang, source FROM texts),
dense AS (
    SELECT lang, source, term, q, count(document)::HUGEINT AS n
    FROM sources JOIN in_language USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
in_source AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM dense
),
distances AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM in_source AS a JOIN in_source AS b ON a.lang = b.lang AND a.term = b.term
    GROUP BY ALL
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item FROM sources AS a JOIN sources AS b ON a.lang = b.lang AND a.source != b.source
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM in_source WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
