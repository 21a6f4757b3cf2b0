WITH fields AS (
    SELECT day, json_types, oldpeak,
        unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS', 'RestingECG',
            'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope', 'DEVICE_ID']) AS field_name,
        unnest([age IS NULL, sex IS NULL, chest_pain_type IS NULL, resting_bp IS NULL,
            cholesterol IS NULL, fasting_bs IS NULL, resting_ecg IS NULL, max_hr IS NULL,
            exercise_angina IS NULL, oldpeak IS NULL, st_slope IS NULL, device_id IS NULL]) AS is_lost
    FROM assessed
    WHERE readable
)
SELECT day AS reading_date, field_name,
    count(*) FILTER (json_types[field_name] IS NULL) AS key_absent,
    count(*) FILTER (json_types[field_name] = 'NULL') AS json_null,
    count(*) FILTER (json_types[field_name] <> 'NULL' AND is_lost) AS wrong_type,
    count(*) FILTER (field_name = 'Oldpeak' AND NOT isfinite(oldpeak)) AS not_finite,
    count(*) FILTER (NOT is_lost) - not_finite AS usable
FROM fields
GROUP BY day, field_name
