SELECT request_id, received_at, device_id, prediction AS posted_prediction,
    intercept + w_age * age + w_sex * try_cast(sex AS INTEGER)
        + w_chest_pain_type * try_cast(chest_pain_type AS INTEGER) + w_resting_bp * resting_bp
        + w_cholesterol * cholesterol + w_fasting_bs * fasting_bs
        + w_resting_ecg * try_cast(resting_ecg AS INTEGER) + w_max_hr * max_hr
        + w_exercise_angina * try_cast(exercise_angina AS INTEGER) + w_oldpeak * oldpeak
        + w_st_slope * try_cast(st_slope AS INTEGER) AS score
FROM checked_requests JOIN linear_models ON model_name = 'standard'
WHERE request_id IN (SELECT request_id FROM decode_alert_labels WHERE undecoded = 0)
    AND (score > 0)::INTEGER <> prediction
