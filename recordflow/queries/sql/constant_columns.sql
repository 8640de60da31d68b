-- uses: drop_conflicts
WITH of_records AS (
    SELECT count(DISTINCT [COLUMNS(r.*)]) = 1
    FROM clean_records AS r SEMI JOIN drop_conflicts USING (record_pos)
),
of_catalog AS (
    SELECT count(DISTINCT [COLUMNS(c.*)]) = 1
    FROM clean_catalog AS c SEMI JOIN drop_conflicts USING (catalog_pos)
)
SELECT 'record' AS side, * FROM of_records UNPIVOT (is_constant FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'catalog', * FROM of_catalog UNPIVOT (is_constant FOR column_name IN (COLUMNS(*)))
