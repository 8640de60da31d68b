-- uses: flatten_text, text_readings
SELECT record_pos, r.release_date
FROM flatten_text AS t LEFT JOIN text_readings AS r ON text = t.release_date
