-- uses: flagged_pairs, catalog_list_items
WITH mentions AS (
    SELECT catalog_pos, trim(unnest(companies), ' ') AS name, 1 AS side FROM flagged_pairs
    UNION
    SELECT catalog_pos, trim(item, ' '), 2
    FROM catalog_list_items
    WHERE column_name = 'production_companies'
),
names AS (SELECT catalog_pos, name, sum(side) AS sides FROM mentions WHERE name <> '' GROUP BY ALL)
SELECT catalog_pos, imdb_id,
    count(*) FILTER (sides = 3) AS in_both,
    count(*) FILTER (sides = 1) AS record_only,
    count(*) FILTER (sides = 2) AS catalog_only
FROM flagged_pairs LEFT JOIN names USING (catalog_pos)
GROUP BY catalog_pos, imdb_id
