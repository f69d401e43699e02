SELECT * EXCLUDE (line_text) FROM {{mendable_lines}}
