-- The CSV records of the delivered catalog files that have the right header.
WITH files AS (
    SELECT file_id, arrived_at, file_text,
        [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])*(?:\n|$)')] AS lines
    FROM catalog_files
),
records AS (
    SELECT file_id, arrived_at, [line FOR line IN lines[2:] IF line <> ''] AS lines
    FROM files
    WHERE lines[1] = 'adult,belongs_to_collection,budget,genres,homepage,id,imdb_id,'
        || 'original_language,original_title,overview,popularity,poster_path,'
        || 'production_companies,production_countries,release_date,revenue,runtime,'
        || 'spoken_languages,status,tagline,title,video,vote_average,vote_count'
),
numbered AS (
    SELECT file_id, arrived_at, generate_subscripts(lines, 1) - 1 AS pos, unnest(lines) AS line
    FROM records
),
fields AS (
    SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS f
    FROM numbered
)
SELECT file_id, arrived_at, pos, f[1] AS adult, f[2] AS belongs_to_collection, f[3] AS budget,
    f[4] AS genres, f[5] AS homepage, f[6] AS id, f[7] AS imdb_id, f[8] AS original_language,
    f[9] AS original_title, f[10] AS overview, f[11] AS popularity, f[12] AS poster_path,
    f[13] AS production_companies, f[14] AS production_countries, f[15] AS release_date,
    f[16] AS revenue, f[17] AS runtime, f[18] AS spoken_languages, f[19] AS status,
    f[20] AS tagline, f[21] AS title, f[22] AS video, f[23] AS vote_average, f[24] AS vote_count
FROM fields
