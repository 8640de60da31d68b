-- uses: clean_catalog
WITH lists AS (
    SELECT catalog_pos, column_name,
        regexp_extract_all(raw_value, '''name'': (''[^'']*''|"[^"]*")', 1) AS names
    FROM clean_catalog JOIN catalog_cells ON pos = catalog_pos AND file_id IS NULL
    WHERE column_name IN
        ('genres', 'production_companies', 'production_countries', 'spoken_languages')
)
SELECT catalog_pos, column_name, generate_subscripts(names, 1)::INT AS place,
    unnest(names)[2:-2] AS item
FROM lists
