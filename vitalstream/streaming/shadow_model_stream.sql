SELECT record_id, device_id, score AS standard_score,
    intercept + w_age * age + w_sex * sex_code + w_chest_pain_type * pain_code
        + w_resting_bp * resting_bp + w_cholesterol * cholesterol + w_fasting_bs * fasting_bs
        + w_resting_ecg * ecg_code + w_max_hr * max_hr + w_exercise_angina * angina_code
        + w_oldpeak * oldpeak + w_st_slope * slope_code AS candidate_score,
    if(candidate_score > 0, 'new_alert', 'lost_alert') AS difference
FROM scored JOIN linear_models ON model_name = 'candidate'
WHERE (score > 0) <> (candidate_score > 0)
