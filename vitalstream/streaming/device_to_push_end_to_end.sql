SELECT id AS message_id, device_id AS token, 'Heart rate alert' AS title, 'Emergency!!!' AS body,
    age::VARCHAR AS data_age, sex_code::VARCHAR AS data_sex,
    pain_code::VARCHAR AS data_chest_pain_type, resting_bp::VARCHAR AS data_resting_bp,
    cholesterol::VARCHAR AS data_cholesterol, fasting_bs::VARCHAR AS data_fasting_bs,
    ecg_code::VARCHAR AS data_resting_ecg, max_hr::VARCHAR AS data_max_hr,
    angina_code::VARCHAR AS data_exercise_angina, oldpeak::DOUBLE::VARCHAR AS data_oldpeak,
    slope_code::VARCHAR AS data_st_slope, device_id AS data_device_id, '1' AS data_prediction
FROM assessed_payloads
WHERE source = 'broker' AND prediction = 1
