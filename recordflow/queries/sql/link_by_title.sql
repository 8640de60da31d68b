-- uses: record_facts, record_fields, clean_catalog
-- DuckDB's levenshtein counts bytes, so one edit is found by comparing the names' ends.
WITH titled AS (
    SELECT 'record' AS side, record_pos AS pos, NULL AS code,
        max(text) FILTER (field = 'title') AS title,
        max(text) FILTER (field = 'year' AND regexp_full_match(text, '\d{4}'))::INT AS year
    FROM record_facts JOIN record_fields USING (record_pos)
    WHERE has_director AND NOT is_series AND imdb_id IS NULL
    GROUP BY record_pos
    UNION ALL
    SELECT 'catalog', catalog_pos, imdb_id, title, year(release_date) FROM clean_catalog
),
named AS (
    SELECT *, lower(trim(regexp_replace(trim(title, ' '), '\([^()]*\)$', ''), ' ')) AS name
    FROM titled
)
SELECT r.pos AS record_pos, c.pos AS catalog_pos, c.code AS imdb_id,
    (r.name <> c.name)::INT AS edits
FROM named AS r JOIN named AS c ON c.year BETWEEN r.year - 1 AND r.year + 1
WHERE r.side = 'record' AND c.side = 'catalog' AND r.name <> '' AND c.name <> ''
    AND abs(length(r.name) - length(c.name)) <= 1
    AND list_bool_or([
        left(r.name, i) = left(c.name, i) AND (
            substr(r.name, i + 2) IN (substr(c.name, i + 1), substr(c.name, i + 2))
            OR substr(r.name, i + 1) = substr(c.name, i + 2))
        FOR i IN range(length(r.name) + 1)])
