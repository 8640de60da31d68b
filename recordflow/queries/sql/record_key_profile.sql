-- uses: page_entries
SELECT field, count(*) AS records,
    count(*) FILTER (kind = 'string') AS as_string,
    count(*) FILTER (kind = 'list') AS as_list,
    count(*) FILTER (kind = 'number') AS as_number,
    count(*) FILTER (kind = 'null') AS as_null,
    count(*) FILTER (kind = 'other') AS as_other,
    min(pos) AS first_pos
FROM page_entries
WHERE file_id IS NULL
GROUP BY field
