SELECT record_id, device_id, age, sex_code AS sex, pain_code AS chest_pain_type, resting_bp,
    cholesterol, fasting_bs, ecg_code AS resting_ecg, max_hr, angina_code AS exercise_angina,
    oldpeak, slope_code AS st_slope, score, prediction
FROM scored
