-- uses: catalog_rows
-- Every catalog value, read strictly as each type, and whether its own column refuses it.
SELECT *,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?\d+ *')
        THEN try_cast(raw_value AS BIGINT) END AS as_whole,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(raw_value AS DOUBLE)) THEN raw_value::DOUBLE END AS as_decimal,
    CASE WHEN regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d *') AND raw_value NOT LIKE '%0000-%'
        THEN try_cast(trim(raw_value) AS DATE) END AS as_date,
    CASE
        WHEN coalesce(raw_value, '') = '' THEN column_name = 'budget'
        WHEN column_name IN ('id', 'budget', 'vote_count') THEN as_whole IS NULL
        WHEN column_name IN ('popularity', 'revenue', 'runtime', 'vote_average')
            THEN as_decimal IS NULL
        ELSE column_name = 'release_date' AND as_date IS NULL
    END AS refused
FROM catalog_rows
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, pos))))
