-- uses: flatten_text, text_readings
SELECT record_pos, r.running_time
FROM flatten_text AS t LEFT JOIN text_readings AS r ON text = t.running_time
