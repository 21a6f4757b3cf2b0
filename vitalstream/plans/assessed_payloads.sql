-- Every parsed payload with its codes, and its score under the deployed model if it has one.
SELECT p.*,
    CASE p.resting_ecg WHEN 'Abnormal' THEN 'ST' ELSE p.resting_ecg END AS ecg_label,
    sx.code AS sex_code, cp.code AS pain_code, ecg.code AS ecg_code,
    an.code AS angina_code, sl.code AS slope_code,
    coalesce(
        p.age::BIGINT + p.resting_bp + p.cholesterol + p.fasting_bs + p.max_hr IS NOT NULL
        AND p.sex || p.chest_pain_type || p.resting_ecg || p.exercise_angina || p.st_slope IS NOT NULL
        AND p.device_id IS NOT NULL AND NOT isnan(p.oldpeak),
        false
    ) AS complete,
    CASE WHEN isfinite(p.oldpeak) THEN
        intercept + w_age * p.age + w_sex * sx.code + w_chest_pain_type * cp.code
        + w_resting_bp * p.resting_bp + w_cholesterol * p.cholesterol + w_fasting_bs * p.fasting_bs
        + w_resting_ecg * ecg.code + w_max_hr * p.max_hr + w_exercise_angina * an.code
        + w_oldpeak * p.oldpeak::DOUBLE + w_st_slope * sl.code
    END AS vitals_score,
    CASE WHEN complete THEN vitals_score END AS score,
    (score > 0)::INTEGER AS prediction
FROM parsed_payloads p
JOIN linear_models ON model_name = 'standard'
LEFT JOIN category_codes sx ON sx.feature = 'Sex' AND sx.category = p.sex
LEFT JOIN category_codes cp ON cp.feature = 'ChestPainType' AND cp.category = p.chest_pain_type
LEFT JOIN category_codes ecg ON ecg.feature = 'RestingECG'
    AND ecg.category = CASE p.resting_ecg WHEN 'Abnormal' THEN 'ST' ELSE p.resting_ecg END
LEFT JOIN category_codes an ON an.feature = 'ExerciseAngina' AND an.category = p.exercise_angina
LEFT JOIN category_codes sl ON sl.feature = 'ST_Slope' AND sl.category = p.st_slope
