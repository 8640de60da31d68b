-- uses: merged_entries, page_facts, text_readings
-- Every film page with the columns of a cleaned record.
SELECT f.file_id, f.pos, imdb_id,
    max(e.text) FILTER (field = 'url') AS url,
    max(e.text) FILTER (field = 'title') AS title,
    max(e.text) FILTER (field = 'imdb_link') AS imdb_link,
    max(box_office) FILTER (field = 'Box office') AS box_office,
    max(budget) FILTER (field = 'Budget') AS budget,
    max(release_date) FILTER (field = 'Release date') AS release_date,
    max(running_time) FILTER (field = 'Running time') AS running_time,
    any_value(items) FILTER (field = 'Language') AS languages,
    any_value(items) FILTER (field = 'Country') AS country,
    any_value(items) FILTER (field = 'Production company(s)') AS companies,
    any_value(items) FILTER (field = 'Distributor') AS distributor,
    any_value(items) FILTER (field = 'Producer(s)') AS producers,
    any_value(items) FILTER (field = 'Director') AS director,
    any_value(items) FILTER (field = 'Starring') AS starring,
    any_value(items) FILTER (field = 'Cinematography') AS cinematography,
    any_value(items) FILTER (field = 'Editor(s)') AS editors,
    any_value(items) FILTER (field = 'Writer(s)') AS writers,
    any_value(items) FILTER (field = 'Composer(s)') AS composers,
    any_value(items) FILTER (field = 'Based on') AS based_on
FROM page_facts AS f
JOIN merged_entries AS e ON e.pos = f.pos AND e.file_id IS NOT DISTINCT FROM f.file_id
LEFT JOIN text_readings USING (text)
WHERE is_film
GROUP BY f.file_id, f.pos, imdb_id
