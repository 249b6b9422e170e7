-- uses: sidecar_labels
SELECT file_id, line_no, line_text, is_anomaly FROM log_file_lines JOIN sidecar_labels USING (file_id, line_no)
