-- uses: delivered_objects
-- Every key of every page. Pages of the first load have a null file_id.
WITH bodies AS (
    SELECT NULL::BIGINT AS file_id, record_pos AS pos,
        CASE WHEN json_valid(record_json) THEN
            CASE WHEN json_type(record_json) = 'OBJECT' THEN record_json::JSON END
        END AS body
    FROM film_records
    UNION ALL
    SELECT file_id, pos, body FROM delivered_objects
),
entries AS (
    SELECT file_id, pos, e.key AS field,
        CASE e.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'other' WHEN 'BOOLEAN' THEN 'other' ELSE 'number'
        END AS kind,
        CASE e.type
            WHEN 'NULL' THEN NULL
            WHEN 'ARRAY' THEN [coalesce(item, 'null') FOR item IN (e.value ->> '$[*]')]
            ELSE [e.value ->> '$']
        END AS items
    FROM bodies, json_each(body) AS e
    QUALIFY row_number() OVER (PARTITION BY file_id, pos, e.key ORDER BY e.id DESC) = 1
)
SELECT *, if(len(items) = 0, '', array_to_string(items, ' ')) AS text FROM entries
