SELECT record_id, day AS alert_date, produced_at, age, sex, chest_pain_type, resting_bp, cholesterol,
    fasting_bs, ecg_label AS resting_ecg, max_hr, exercise_angina, oldpeak, st_slope, device_id,
    prediction
FROM scored
WHERE prediction = 1
