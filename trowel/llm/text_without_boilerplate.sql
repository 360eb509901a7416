-- Every text without the lines that five or more distinct sources carry, counted exactly.
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, E' \t\r\f' || chr(11)) AS content
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
        unnest(parts) WITH ORDINALITY AS numbered (line, position)
),
widespread AS (
    SELECT content FROM lines WHERE content != '' GROUP BY content HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (widespread.content IS NULL), '') AS text,
        count(*) AS n_lines,
        count(widespread.content) AS n_removed
    FROM lines LEFT JOIN widespread ON lines.content = widespread.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
