-- uses: record_facts
SELECT min(record_pos) AS record_pos, imdb_id, count(*) AS copies
FROM record_facts
WHERE is_film
GROUP BY imdb_id
