-- uses: flatten_text, text_readings
SELECT record_pos, takings.collapsed AS box_office, cost.collapsed AS budget
FROM flatten_text AS t
LEFT JOIN text_readings AS takings ON takings.text = t.box_office
LEFT JOIN text_readings AS cost ON cost.text = t.budget
