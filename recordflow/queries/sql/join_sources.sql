-- uses: flagged_pairs
SELECT catalog_pos, record_pos, imdb_id, title_wiki, title_kaggle, running_time, runtime,
    budget_wiki, budget_kaggle, box_office, revenue, release_date_wiki, release_date_kaggle,
    languages, original_language, video
FROM flagged_pairs
