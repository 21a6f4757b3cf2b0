SELECT device_id, record_id, produced_at, age, sex, chest_pain_type, resting_bp, cholesterol,
    fasting_bs, resting_ecg, max_hr, exercise_angina, oldpeak, st_slope
FROM assessed
WHERE complete
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY produced_at DESC, record_id DESC) = 1
