SELECT model_name, levels, deviations, centres, regexp_extract(threshold_text, '\S+')::DOUBLE AS threshold
FROM detector_models
WHERE model_name IN ('live', 'candidate')
