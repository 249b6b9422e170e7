-- uses: parsed_lines
SELECT * EXCLUDE (score) FROM parsed_lines WHERE origin = 'log_topic'
