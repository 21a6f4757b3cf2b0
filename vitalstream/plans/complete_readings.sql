SELECT record_id, age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg,
    max_hr, exercise_angina, oldpeak, st_slope, device_id
FROM assessed
WHERE complete
