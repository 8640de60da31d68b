-- uses: page_entries
-- Per page with any key: the tests that make it a film, and its film code.
SELECT file_id, pos,
    bool_or(field IN ('Director', 'Directed by')) AS has_director,
    bool_or(field = 'imdb_link') AS has_link,
    bool_or(field = 'No. of episodes') AS is_series,
    has_director AND has_link AND NOT is_series AS is_film,
    nullif(regexp_extract(max(text) FILTER (field = 'imdb_link'), 'tt[0-9]{7}'), '') AS imdb_id
FROM page_entries
GROUP BY file_id, pos
