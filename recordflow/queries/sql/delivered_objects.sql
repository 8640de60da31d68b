-- The objects of the delivered files that are JSON arrays of objects.
WITH arrays AS (
    SELECT file_id, arrived_at,
        CASE WHEN json_valid(file_text) THEN
            CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
        END AS elements
    FROM record_files
)
SELECT file_id, arrived_at, generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS body
FROM arrays
WHERE len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
