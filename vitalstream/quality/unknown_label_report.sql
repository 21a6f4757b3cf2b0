WITH labels AS (
    SELECT device_id, produced_at, oldpeak,
        list_count([sex_code, pain_code, ecg_code, angina_code, slope_code]) AS known_labels,
        unnest(['Sex', 'ChestPainType', 'RestingECG', 'ExerciseAngina', 'ST_Slope']) AS feature,
        unnest([sex, chest_pain_type, ecg_label, exercise_angina, st_slope]) AS category,
        unnest([sex_code, pain_code, ecg_code, angina_code, slope_code]) AS code
    FROM assessed
    WHERE complete
)
SELECT feature, category, count(*) AS readings,
    count(*) FILTER (known_labels = 4 AND isfinite(oldpeak)) AS sole_cause,
    count(DISTINCT device_id) AS devices, min(produced_at) AS first_seen
FROM labels
WHERE code IS NULL
GROUP BY feature, category
