WITH swapped AS (
    SELECT day, prediction = 1 AS was_alert,
        CASE WHEN complete AND isfinite(oldpeak) THEN
            intercept + w_age * age + w_sex * sx.code + w_chest_pain_type * cp.code
            + w_resting_bp * resting_bp + w_cholesterol * cholesterol + w_fasting_bs * fasting_bs
            + w_resting_ecg * ecg.code + w_max_hr * max_hr + w_exercise_angina * an.code
            + w_oldpeak * oldpeak::DOUBLE + w_st_slope * sl.code > 0
        END AS is_alert
    FROM assessed
    JOIN linear_models ON model_name = 'standard'
    LEFT JOIN fit_vocabulary sx ON sx.feature = 'Sex' AND sx.category = sex
    LEFT JOIN fit_vocabulary cp ON cp.feature = 'ChestPainType' AND cp.category = chest_pain_type
    LEFT JOIN fit_vocabulary ecg ON ecg.feature = 'RestingECG' AND ecg.category = ecg_label
    LEFT JOIN fit_vocabulary an ON an.feature = 'ExerciseAngina' AND an.category = exercise_angina
    LEFT JOIN fit_vocabulary sl ON sl.feature = 'ST_Slope' AND sl.category = st_slope
)
SELECT day AS reading_date, count(was_alert) AS scored,
    count(is_alert) FILTER (was_alert IS NULL) AS readings_gained,
    count(was_alert) FILTER (is_alert IS NULL) AS readings_lost,
    count(*) FILTER (was_alert) AS alerts,
    count(*) FILTER (is_alert AND was_alert IS NOT TRUE) AS alerts_gained,
    count(*) FILTER (was_alert AND is_alert IS NOT TRUE) AS alerts_lost
FROM swapped
GROUP BY day
