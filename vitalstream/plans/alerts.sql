-- The log's alerts, with their 13 fields.
SELECT record_id, sha256(topic || '/' || record_id) AS alert_id, produced_at,
    age, sex_code::VARCHAR AS sex, pain_code::VARCHAR AS chest_pain_type,
    resting_bp, cholesterol, fasting_bs, ecg_code::VARCHAR AS resting_ecg, max_hr,
    angina_code::VARCHAR AS exercise_angina, oldpeak, slope_code::VARCHAR AS st_slope,
    device_id, prediction
FROM scored
WHERE prediction = 1
