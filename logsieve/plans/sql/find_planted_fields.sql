-- uses: parsed_lines
SELECT shard_id AS file_id, offset_no AS line_no,
    CASE holder WHEN 'top' THEN key ELSE 'context.' || key END AS field_path, client_ip
FROM line_fields JOIN parsed_lines USING (origin, shard_id, offset_no)
WHERE origin = 'log_file_lines' AND (key = 'is_anomaly' OR key = 'anomaly_score' AND holder = 'top')
