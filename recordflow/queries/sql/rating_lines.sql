-- The well-formed lines of the delivered rating files that have the right header.
WITH files AS (
    SELECT file_id, arrived_at, string_split_regex(file_text, '\r?\n') AS lines FROM rating_files
),
numbered AS (
    SELECT file_id, arrived_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
    WHERE lines[1] = 'userId,movieId,rating,timestamp'
)
SELECT file_id, arrived_at, line_no,
    nullif(split_part(line, ',', 1), '')::BIGINT AS user_id,
    nullif(split_part(line, ',', 2), '')::BIGINT AS movie_id,
    nullif(split_part(line, ',', 3), '')::DOUBLE AS rating,
    try_cast(split_part(line, ',', 4) AS BIGINT) AS epoch_s
FROM numbered
WHERE regexp_full_match(line, '(-?\d{1,18})?,(-?\d{1,18})?,(-?\d{1,18}(\.\d+)?)?,(-?\d{1,18})?')
