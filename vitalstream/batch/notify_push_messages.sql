SELECT request_id, device_id AS token, 'Heart rate alert' AS title, 'Emergency!!!' AS body,
    age::VARCHAR AS data_age, sex AS data_sex, chest_pain_type AS data_chest_pain_type,
    resting_bp::VARCHAR AS data_resting_bp, cholesterol::VARCHAR AS data_cholesterol,
    fasting_bs::VARCHAR AS data_fasting_bs, resting_ecg AS data_resting_ecg,
    max_hr::VARCHAR AS data_max_hr, exercise_angina AS data_exercise_angina,
    oldpeak::VARCHAR AS data_oldpeak, st_slope AS data_st_slope, device_id AS data_device_id,
    prediction::VARCHAR AS data_prediction
FROM checked_requests
WHERE is_valid
