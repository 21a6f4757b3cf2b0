SELECT record_id, sex, sex_code, chest_pain_type, pain_code AS chest_pain_type_code,
    ecg_label AS resting_ecg, ecg_code AS resting_ecg_code, exercise_angina,
    angina_code AS exercise_angina_code, st_slope, slope_code AS st_slope_code
FROM assessed
WHERE complete
