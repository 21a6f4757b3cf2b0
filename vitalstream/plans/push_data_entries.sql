SELECT request_id,
    unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS', 'RestingECG',
        'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope', 'DEVICE_ID', 'prediction']) AS json_key,
    unnest([age::VARCHAR, sex, chest_pain_type, resting_bp::VARCHAR, cholesterol::VARCHAR,
        fasting_bs::VARCHAR, resting_ecg, max_hr::VARCHAR, exercise_angina, oldpeak::VARCHAR,
        st_slope, device_id, prediction::VARCHAR]) AS text
FROM checked_requests
WHERE is_valid
