-- uses: page_facts
-- page_facts for every record of the first load.
SELECT record_pos, record_json, has_director, has_link, is_series, is_film, imdb_id
FROM film_records LEFT JOIN page_facts ON pos = record_pos AND file_id IS NULL
