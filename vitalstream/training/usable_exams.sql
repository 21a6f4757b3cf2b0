-- The distinct, diagnosed exams with all features, and their score under the deployed model.
SELECT DISTINCT e.* REPLACE (oldpeak::DOUBLE AS oldpeak),
    [age, sx.code, cp.code, resting_bp, cholesterol, fasting_bs, ecg.code, max_hr, an.code,
        oldpeak::DOUBLE, sl.code] AS features,
    intercept + w_age * age + w_sex * sx.code + w_chest_pain_type * cp.code
        + w_resting_bp * resting_bp + w_cholesterol * cholesterol + w_fasting_bs * fasting_bs
        + w_resting_ecg * ecg.code + w_max_hr * max_hr + w_exercise_angina * an.code
        + w_oldpeak * oldpeak::DOUBLE + w_st_slope * sl.code AS score
FROM clinic_exams e
JOIN linear_models ON model_name = 'standard'
JOIN category_codes sx ON sx.feature = 'Sex' AND sx.category = sex
JOIN category_codes cp ON cp.feature = 'ChestPainType' AND cp.category = chest_pain_type
JOIN category_codes ecg ON ecg.feature = 'RestingECG'
    AND ecg.category = CASE resting_ecg WHEN 'Abnormal' THEN 'ST' ELSE resting_ecg END
JOIN category_codes an ON an.feature = 'ExerciseAngina' AND an.category = exercise_angina
JOIN category_codes sl ON sl.feature = 'ST_Slope' AND sl.category = st_slope
WHERE heart_disease IN (0, 1) AND isfinite(score)
