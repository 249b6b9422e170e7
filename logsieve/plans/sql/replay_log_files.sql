SELECT NULL::VARCHAR AS record_key, line_text AS payload FROM log_file_lines
