-- uses: dedup_keep_first, record_fields
SELECT imdb_id, later.field, kept.text AS kept_text, count(DISTINCT later.text) AS other_texts,
    min(later.record_pos) AS first_other_pos
FROM dedup_keep_first AS chosen
JOIN record_facts AS page USING (imdb_id)
JOIN record_fields AS later ON later.record_pos = page.record_pos
LEFT JOIN record_fields AS kept ON kept.record_pos = chosen.record_pos AND kept.field = later.field
WHERE is_film AND later.text IS NOT NULL AND later.text IS DISTINCT FROM kept.text
GROUP BY ALL
