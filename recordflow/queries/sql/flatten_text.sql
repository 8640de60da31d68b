-- uses: page_entries
SELECT record_pos,
    max(text) FILTER (field = 'Box office') AS box_office,
    max(text) FILTER (field = 'Budget') AS budget,
    max(text) FILTER (field = 'Release date') AS release_date,
    max(text) FILTER (field = 'Running time') AS running_time
FROM film_records LEFT JOIN page_entries ON pos = record_pos AND file_id IS NULL
GROUP BY record_pos
