WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line) AS place,
        list_distinct(regexp_extract_all(content, '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS line, unnest(parts) AS content FROM split)
),
entries AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
-- Only a line of about the same size can share four fifths of the words.
probes AS (
    SELECT *, unnest(generate_series(4 * size // 5, 5 * size // 4)) AS other_size FROM entries
),
repeats AS (
    SELECT DISTINCT a.place
    FROM probes AS a
    JOIN entries AS b ON b.word = a.word AND b.size = a.other_size AND b.place < a.place
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
rewritten AS (
    SELECT doc_id, count(r.place) AS removed,
        coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (r.place IS NULL), '') AS rest
    FROM lines AS l LEFT JOIN repeats AS r ON r.place = l.place
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
