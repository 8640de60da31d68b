-- uses: catalog_cells
-- Every catalog row's typed columns, null where malformed.
SELECT file_id, pos, bool_or(refused) AS refused,
    max(as_whole) FILTER (column_name = 'budget') AS budget,
    max(as_whole) FILTER (column_name = 'id') AS id,
    max(as_decimal) FILTER (column_name = 'popularity') AS popularity,
    max(as_date) FILTER (column_name = 'release_date') AS release_date,
    max(as_decimal) FILTER (column_name = 'revenue') AS revenue,
    max(as_decimal) FILTER (column_name = 'runtime') AS runtime,
    max(as_decimal) FILTER (column_name = 'vote_average') AS vote_average,
    max(as_whole) FILTER (column_name = 'vote_count') AS vote_count
FROM catalog_cells
GROUP BY file_id, pos
