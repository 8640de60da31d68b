-- uses: clean_catalog
WITH keyed AS (
    SELECT unnest(['id', 'imdb_id']) AS key_name, unnest([id::VARCHAR, imdb_id]) AS key_value,
        catalog_pos, struct_update(c, catalog_pos := 0) AS content
    FROM clean_catalog AS c
)
SELECT key_name, key_value, count(*) AS copies, count(DISTINCT content) AS variants,
    min(catalog_pos) AS first_pos
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING copies > 1
