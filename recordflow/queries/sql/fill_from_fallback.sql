-- uses: competing_measures
SELECT catalog_pos, measure, if(in_catalog = 0, in_record, in_catalog) AS amount,
    if(in_catalog = 0, 'record', 'catalog') AS origin
FROM competing_measures
