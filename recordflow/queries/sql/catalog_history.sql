-- uses: typed_catalog
WITH revisions AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (file_id, pos))) AS content
    FROM typed_catalog
    WHERE id IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY id, file_id)
),
openings AS (
    SELECT * FROM revisions
    QUALIFY content
        IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY file_id NULLS FIRST)
)
SELECT id, (row_number() OVER in_order)::INT AS version, file_id AS from_file,
    lead(file_id) OVER in_order AS to_file, imdb_id, title, release_date, budget, revenue, runtime,
    popularity, vote_average, vote_count
FROM openings
WINDOW in_order AS (PARTITION BY id ORDER BY file_id NULLS FIRST)
