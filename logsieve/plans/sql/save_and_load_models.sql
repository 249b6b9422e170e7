WITH checked AS (
    SELECT *, regexp_replace(coalesce(threshold_text, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS trimmed,
        NOT regexp_full_match(trimmed, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') AS used_fallback,
        CASE WHEN used_fallback THEN 3.5 ELSE try_cast(trimmed AS DOUBLE) END AS threshold,
        len(levels) > 0 AND list_unique(levels) = len(levels)
        AND len(deviations) = 4 AND len([d FOR d IN deviations IF isfinite(d) AND d >= 0]) = 4
        AND len(centres) > 0
        AND len([c FOR c IN centres IF len(c) = 4 AND len([x FOR x IN c IF isfinite(x)]) = 4]) = len(centres) AS shaped,
        CASE
            WHEN NOT shaped THEN 'bad_shape'
            WHEN isfinite(threshold) AND threshold >= 0 THEN 'ok'
            ELSE 'bad_threshold'
        END AS status
    FROM detector_models
)
SELECT checked.model_name, checked.status, checked.used_fallback, ok.threshold, ok.levels, ok.deviations, ok.centres
FROM checked LEFT JOIN checked AS ok ON ok.model_name = checked.model_name AND ok.status = 'ok'
