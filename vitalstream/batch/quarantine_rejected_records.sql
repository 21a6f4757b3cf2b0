SELECT record_id, device_id,
    CASE
        WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT readable THEN 'bad_json'
        WHEN NOT complete THEN 'incomplete'
        WHEN sex_code + pain_code + ecg_code + angina_code + slope_code IS NULL THEN 'unknown_label'
        ELSE 'not_finite'
    END AS reason,
    CASE reason
        WHEN 'incomplete' THEN concat_ws(',',
            if(age IS NULL, 'Age', NULL), if(sex IS NULL, 'Sex', NULL),
            if(chest_pain_type IS NULL, 'ChestPainType', NULL),
            if(resting_bp IS NULL, 'RestingBP', NULL), if(cholesterol IS NULL, 'Cholesterol', NULL),
            if(fasting_bs IS NULL, 'FastingBS', NULL), if(resting_ecg IS NULL, 'RestingECG', NULL),
            if(max_hr IS NULL, 'MaxHR', NULL), if(exercise_angina IS NULL, 'ExerciseAngina', NULL),
            if(oldpeak IS NULL OR isnan(oldpeak), 'Oldpeak', NULL),
            if(st_slope IS NULL, 'ST_Slope', NULL), if(device_id IS NULL, 'DEVICE_ID', NULL))
        WHEN 'unknown_label' THEN concat_ws(',',
            if(sex_code IS NULL, 'Sex', NULL), if(pain_code IS NULL, 'ChestPainType', NULL),
            if(ecg_code IS NULL, 'RestingECG', NULL), if(angina_code IS NULL, 'ExerciseAngina', NULL),
            if(slope_code IS NULL, 'ST_Slope', NULL))
        WHEN 'not_finite' THEN 'Oldpeak'
        ELSE ''
    END AS bad_fields
FROM assessed
WHERE score IS NULL
