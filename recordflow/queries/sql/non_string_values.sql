-- uses: dedup_keep_first, record_fields
SELECT record_pos, field, kind, text AS flat_text
FROM dedup_keep_first JOIN record_fields USING (record_pos)
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time')
    AND kind NOT IN ('string', 'null')
