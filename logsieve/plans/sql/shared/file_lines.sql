-- uses: parsed_lines
SELECT shard_id AS file_id, offset_no AS line_no, * EXCLUDE (shard_id, offset_no, score)
FROM parsed_lines
WHERE origin = 'log_file_lines'
