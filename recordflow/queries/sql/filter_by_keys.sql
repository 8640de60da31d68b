-- uses: record_facts
SELECT record_pos, record_json FROM record_facts WHERE is_film
