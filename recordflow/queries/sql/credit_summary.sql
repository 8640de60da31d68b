-- uses: reconcile_movies, film_totals
WITH mentions AS (
    SELECT credit, trim(unnest(names), ' ') AS person, kaggle_id, release_date
    FROM reconcile_movies UNPIVOT (names FOR credit IN
        (director, producers, starring, cinematography, editors, writers, composers))
    WHERE kaggle_id IS NOT NULL
),
per_film AS (
    SELECT credit, person, kaggle_id, min(release_date) AS earliest, max(release_date) AS latest
    FROM mentions
    WHERE person <> ''
    GROUP BY ALL
)
SELECT credit, person, count(*) AS films, min(earliest) AS first_release,
    max(latest) AS last_release, coalesce(sum(t.ratings), 0)::BIGINT AS ratings,
    sum(stars) / sum(t.ratings) AS mean_rating
FROM per_film LEFT JOIN film_totals AS t USING (kaggle_id)
GROUP BY credit, person
