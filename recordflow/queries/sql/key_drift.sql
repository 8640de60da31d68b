-- uses: page_entries
SELECT field, count(*) - count(file_id) AS old_records, count(file_id) AS new_records,
    old_records / (SELECT nullif(count(*), 0) FROM film_records) AS old_share,
    new_records / (SELECT nullif(count(*), 0) FROM delivered_objects) AS new_share,
    CASE 0 WHEN old_records THEN 'added' WHEN new_records THEN 'gone' ELSE 'both' END AS status
FROM page_entries
GROUP BY field
