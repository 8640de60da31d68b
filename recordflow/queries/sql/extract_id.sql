-- uses: record_facts
SELECT record_pos, imdb_id FROM record_facts
