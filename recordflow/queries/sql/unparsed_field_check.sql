-- uses: filter_by_keys, record_fields, text_readings, alt_title_keys
SELECT field, count(*) AS filled,
    count(*) FILTER (is_worded OR is_grouped) AS money_texts,
    count(*) FILTER (is_dated) AS date_texts,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x{036F}\PL]')) AS foreign_texts
FROM filter_by_keys JOIN record_fields USING (record_pos) JOIN text_readings USING (text)
WHERE field NOT IN ('Box office', 'Budget', 'Release date', 'url', 'imdb_link')
    AND field NOT IN (FROM alt_title_keys)
GROUP BY field
HAVING money_texts + date_texts + foreign_texts > 0
