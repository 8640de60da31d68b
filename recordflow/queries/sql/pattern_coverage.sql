-- uses: dedup_keep_first, record_fields, text_readings
SELECT field, form, count(text) AS filled,
    count(*) FILTER (
        CASE form WHEN 'worded' THEN is_worded WHEN 'grouped' THEN is_grouped ELSE is_minutes END
    ) AS matching
FROM (
    VALUES ('Box office', 'worded'), ('Box office', 'grouped'), ('Budget', 'worded'),
        ('Budget', 'grouped'), ('Running time', 'minutes')
) AS forms (field, form)
LEFT JOIN (
    dedup_keep_first JOIN record_fields USING (record_pos) JOIN text_readings USING (text)
) USING (field)
GROUP BY field, form
