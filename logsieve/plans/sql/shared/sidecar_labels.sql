SELECT file_id, line_no,
    CASE WHEN regexp_full_match(line_text, ' *[01](\.0)? *') THEN contains(line_text, '1')::INTEGER END AS is_anomaly
FROM label_file_lines
