WITH chosen AS (
    SELECT *, coalesce((
        SELECT first(model_name ORDER BY rollout_at DESC, model_name)
        FROM linear_models WHERE rollout_at <= produced_at
    ), 'standard') AS model_name
    FROM (SELECT * EXCLUDE (score, prediction) FROM scored)
)
SELECT record_id, device_id, model_name,
    intercept + w_age * age + w_sex * sex_code + w_chest_pain_type * pain_code
        + w_resting_bp * resting_bp + w_cholesterol * cholesterol + w_fasting_bs * fasting_bs
        + w_resting_ecg * ecg_code + w_max_hr * max_hr + w_exercise_angina * angina_code
        + w_oldpeak * oldpeak + w_st_slope * slope_code AS score,
    (score > 0)::INTEGER AS prediction
FROM chosen JOIN linear_models USING (model_name)
