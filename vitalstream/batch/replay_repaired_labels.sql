WITH labels AS (
    SELECT record_id,
        unnest(['Sex', 'ChestPainType', 'RestingECG', 'ExerciseAngina', 'ST_Slope']) AS label_feature,
        lower(trim(unnest([sex, chest_pain_type, ecg_label, exercise_angina, st_slope]), ' ')) AS folded,
        unnest([sex_code, pain_code, ecg_code, angina_code, slope_code]) AS known_code,
        unnest([w_sex, w_chest_pain_type, w_resting_ecg, w_exercise_angina, w_st_slope]) AS weight
    FROM assessed JOIN linear_models ON model_name = 'standard'
    WHERE complete AND isfinite(oldpeak) AND score IS NULL
),
repairs AS (
    SELECT record_id, weight * coalesce(known_code, (
        SELECT min(code) FROM category_codes
        WHERE feature = label_feature AND lower(category)
            = if(label_feature = 'RestingECG' AND folded = 'abnormal', 'st', folded)
        HAVING count(*) = 1
    )) AS term
    FROM labels
),
recovered AS (
    SELECT record_id, sum(term) AS category_terms FROM repairs GROUP BY ALL HAVING count(term) = 5
)
SELECT record_id, device_id, score, prediction, false AS repaired FROM scored
UNION ALL
SELECT record_id, device_id,
    intercept + category_terms + w_age * age + w_resting_bp * resting_bp + w_cholesterol * cholesterol
        + w_fasting_bs * fasting_bs + w_max_hr * max_hr + w_oldpeak * oldpeak::DOUBLE AS new_score,
    (new_score > 0)::INTEGER, true
FROM recovered JOIN assessed USING (record_id) JOIN linear_models ON model_name = 'standard'
