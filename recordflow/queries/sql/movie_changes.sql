-- uses: reconcile_movies, refresh_movies
WITH pairs AS (
    SELECT kaggle_id, old_row, new_row
    FROM (SELECT kaggle_id, to_json(m) AS old_row FROM reconcile_movies AS m)
    FULL JOIN (SELECT kaggle_id, to_json(m) AS new_row FROM refresh_movies AS m) USING (kaggle_id)
),
cells AS (
    SELECT kaggle_id, place, name, json_extract_string(old_row, name) AS a,
        json_extract_string(new_row, name) AS b, try_cast(a AS DOUBLE) AS x,
        try_cast(b AS DOUBLE) AS y
    FROM (SELECT *, unnest(json_keys(new_row)) AS name,
        generate_subscripts(json_keys(new_row), 1) AS place FROM pairs WHERE old_row IS NOT NULL)
),
differences AS (
    SELECT DISTINCT kaggle_id, place, name
    FROM cells
    WHERE a IS DISTINCT FROM b AND (
        name IN ('runtime', 'budget', 'revenue', 'popularity', 'vote_average')
        AND abs(x - y) <= 1e-9 * greatest(abs(x), abs(y))) IS NOT TRUE
),
films AS (
    SELECT kaggle_id, count(old_row) AS old_rows, count(new_row) AS new_rows FROM pairs GROUP BY ALL
)
SELECT kaggle_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
        WHEN names IS NOT NULL THEN 'updated' WHEN old_rows > 1 THEN 'deduplicated' END AS change,
    old_rows, coalesce(names, []) AS changed_columns
FROM films LEFT JOIN (
    SELECT kaggle_id, list(name ORDER BY place) AS names FROM differences GROUP BY ALL
) USING (kaggle_id)
WHERE change IS NOT NULL
