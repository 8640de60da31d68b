-- uses: flatten_text, text_readings
SELECT record_pos, uncited AS budget
FROM flatten_text AS t LEFT JOIN text_readings ON text = t.budget
