-- A line delivered again replaces the earlier delivery.
SELECT * EXCLUDE (line_id) FROM {typed_lines}
WHERE line_id IN (SELECT max(line_id) FROM price_csv GROUP BY file_name, line_no)
