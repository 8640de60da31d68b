-- uses: catalog_cells
SELECT column_name,
    count(*) FILTER (raw_value <> '') AS filled,
    count(*) FILTER (raw_value IN ('True', 'False')) AS booleans,
    count(as_whole) AS integers,
    count(as_decimal) AS decimals,
    count(as_date) AS dates,
    CASE filled
        WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
        WHEN decimals THEN 'double' WHEN dates THEN 'date' ELSE 'string'
    END AS inferred_type
FROM (DESCRIBE film_catalog)
LEFT JOIN (FROM catalog_cells WHERE file_id IS NULL) USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
