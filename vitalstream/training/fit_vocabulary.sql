WITH labels AS (
    SELECT DISTINCT exam_id,
        unnest(['Sex', 'ChestPainType', 'RestingECG', 'ExerciseAngina', 'ST_Slope']) AS feature,
        unnest([sex, chest_pain_type, if(resting_ecg = 'Abnormal', 'ST', resting_ecg),
            exercise_angina, st_slope]) AS category
    FROM clinic_exams
)
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
    count(*) AS exams, min(category_codes.code) AS stored_code
FROM labels LEFT JOIN category_codes USING (feature, category)
WHERE category IS NOT NULL
GROUP BY feature, category
