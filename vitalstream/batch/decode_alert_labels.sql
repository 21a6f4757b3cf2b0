WITH labels AS (
    SELECT feature, code::VARCHAR AS code, min(category) AS category FROM category_codes GROUP BY ALL
)
SELECT request_id, device_id, sx.category AS sex, cp.category AS chest_pain_type,
    ecg.category AS resting_ecg, an.category AS exercise_angina, sl.category AS st_slope,
    5 - list_count([sx.code, cp.code, ecg.code, an.code, sl.code])::INTEGER AS undecoded
FROM checked_requests r
LEFT JOIN labels sx ON sx.feature = 'Sex' AND sx.code = r.sex
LEFT JOIN labels cp ON cp.feature = 'ChestPainType' AND cp.code = r.chest_pain_type
LEFT JOIN labels ecg ON ecg.feature = 'RestingECG' AND ecg.code = r.resting_ecg
LEFT JOIN labels an ON an.feature = 'ExerciseAngina' AND an.code = r.exercise_angina
LEFT JOIN labels sl ON sl.feature = 'ST_Slope' AND sl.code = r.st_slope
WHERE is_valid
