-- uses: sidecar_labels
SELECT file_id, count(logs.line_no) AS log_lines, count(sidecar.line_no) AS label_lines,
    count(logs.line_no + sidecar.line_no) AS paired, count(*) FILTER (is_anomaly = 1) AS attack_labels,
    label_lines - count(is_anomaly) AS bad_labels,
    CASE
        WHEN label_lines = 0 THEN 'no_sidecar'
        WHEN log_lines = 0 THEN 'no_logs'
        WHEN paired < count(*) THEN 'length_mismatch'
        WHEN bad_labels > 0 THEN 'bad_labels'
        ELSE 'ok'
    END AS status
FROM log_file_lines AS logs FULL JOIN sidecar_labels AS sidecar USING (file_id, line_no)
GROUP BY file_id
