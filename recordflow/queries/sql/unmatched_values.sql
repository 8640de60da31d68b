-- uses: dedup_keep_first, record_fields, text_readings
SELECT record_pos, field, text AS flat_text
FROM dedup_keep_first JOIN record_fields USING (record_pos) JOIN text_readings USING (text)
WHERE field IN ('Box office', 'Budget') AND NOT (is_worded OR is_grouped)
    OR field = 'Running time' AND NOT is_minutes
