-- uses: page_entries
-- Every distinct text, read as money, as a date and as a duration.
-- DuckDB's patterns cannot look ahead, so the space before 'million' is marked as chr(1).
WITH texts AS (SELECT DISTINCT text FROM page_entries WHERE text IS NOT NULL),
prepared AS (
    SELECT text,
        regexp_replace(text, '\$[^\n]*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed,
        regexp_replace(text, '\[\d+\][\t-\r\x{85}\pZ]*', '', 'g') AS uncited,
        regexp_replace(collapsed, '\[\d+\][\t-\r\x{85}\pZ]*', '', 'g') AS collapsed_uncited,
        [regexp_replace(t, '[\t\v\f\r\x{85}\pZ]', ' ', 'g')
            FOR t IN [text, collapsed, collapsed_uncited]] AS spaced,
        [regexp_replace(lower(t), '\s([mb]illion)', chr(1) || '\1', 'g') FOR t IN spaced] AS marked
    FROM texts
),
forms AS (
    SELECT *,
        '\$\s*(\d+\.?\d*)[\s\x01]*([mb])illi?on' AS worded,
        '\$\s*(\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$)' AS grouped,
        '(January|February|March|April|May|June|July|August|September|October|November|December)'
            AS month_name,
        month_name || '\s([123]\d),\s(\d{4})|(\d{4}).([01]\d).([123]\d)|'
            || month_name || '\s(\d{4})' AS dated
    FROM prepared
),
found AS (
    SELECT *,
        [[regexp_extract(t, worded || '|' || grouped, 1),
          regexp_extract(t, worded || '|' || grouped, 2),
          regexp_extract(t, worded || '|' || grouped, 3)] FOR t IN marked] AS money,
        replace(regexp_extract(spaced[1], dated || '|\d{4}'), chr(10), ' ') AS day_text,
        regexp_extract(spaced[1], '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m', ['h', 'hm', 'm']) AS span
    FROM forms
)
SELECT text, collapsed, uncited,
    regexp_matches(marked[1], worded) AS is_worded,
    regexp_matches(marked[1], grouped) AS is_grouped,
    regexp_matches(spaced[1], '^\d*\s*[mM]') AS is_minutes,
    regexp_matches(spaced[1], dated) AS is_dated,
    [CASE m[2]
        WHEN 'm' THEN m[1]::DOUBLE * 1e6
        WHEN 'b' THEN m[1]::DOUBLE * 1e9
        ELSE try_cast(replace(m[3], ',', '') AS DOUBLE)
    END FOR m IN money] AS amounts,
    amounts[2] AS box_office,
    amounts[3] AS budget,
    CASE
        WHEN regexp_matches(day_text, '^0000|^[A-Z].*0000$') THEN NULL
        WHEN regexp_matches(day_text, '^\d.{9}')
            THEN try_cast(concat_ws('-', day_text[1:4], day_text[6:7], day_text[9:10]) AS DATE)
        ELSE try_strptime(day_text, ['%B %d, %Y', '%B %Y', '%Y'])::DATE
    END AS release_date,
    60 * ('0' || span.h)::DOUBLE + ('0' || span.hm || span.m)::DOUBLE AS running_time
FROM found
