-- uses: file_lines, sidecar_labels
WITH probes AS (
    SELECT file_id, unnest(generate_series(-3, 3))::INTEGER AS shift,
        CASE
            WHEN (regexp_matches(message, 'SQL|UNION|SELECT') OR bytes_sent > 1000000)
                AND regexp_matches(message, 'status 401|Login attempt') IS NOT TRUE
            THEN line_no
        END AS line_no
    FROM file_lines
)
SELECT probes.file_id, shift, count(is_anomaly) AS compared, count(*) FILTER (is_anomaly = 1) AS agreeing,
    row_number() OVER (PARTITION BY probes.file_id ORDER BY agreeing DESC, abs(shift), shift) = 1
        AND agreeing > 0 AS best
FROM probes
LEFT JOIN sidecar_labels AS labels ON labels.file_id = probes.file_id AND labels.line_no = probes.line_no + shift
GROUP BY probes.file_id, shift
