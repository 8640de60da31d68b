-- uses: clean_records, clean_catalog
-- Every joined pair with all columns of both sides, and whether it is mislinked.
SELECT
    r.* RENAME (title AS title_wiki, budget AS budget_wiki, release_date AS release_date_wiki),
    c.* EXCLUDE (imdb_id) RENAME (
        title AS title_kaggle, budget AS budget_kaggle, release_date AS release_date_kaggle),
    coalesce(r.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01', FALSE)
        AS mislinked
FROM clean_records AS r JOIN clean_catalog AS c ON c.imdb_id = r.imdb_id
