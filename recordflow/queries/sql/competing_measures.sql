-- uses: flagged_pairs
SELECT catalog_pos,
    unnest(['runtime', 'budget', 'revenue']) AS measure,
    unnest([running_time, budget_wiki, box_office]) AS in_record,
    unnest([runtime, budget_kaggle::DOUBLE, revenue]) AS in_catalog
FROM flagged_pairs
