-- uses: typed_pages, newest_catalog
-- The movies table as built from the 'first' load, from the 'delivered' files, and from 'both'.
WITH pages AS (
    SELECT *
    FROM (SELECT unnest([if(file_id IS NULL, 'first', 'delivered'), 'both']) AS inputs, *
        FROM typed_pages)
    QUALIFY row_number() OVER (PARTITION BY inputs, imdb_id ORDER BY file_id NULLS FIRST, pos) = 1
),
listed AS (
    SELECT if(file_id IS NULL, 'first', 'delivered') AS inputs, * FROM typed_catalog
    UNION ALL
    SELECT 'both', * FROM newest_catalog
)
SELECT inputs, imdb_id, id AS kaggle_id, c.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(c.budget = 0, r.budget, c.budget::DOUBLE) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    c.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers,
    director, starring, cinematography, editors, writers, composers, based_on
FROM pages AS r JOIN listed AS c USING (inputs, imdb_id)
WHERE (r.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
