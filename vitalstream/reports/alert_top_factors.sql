WITH features AS (
    SELECT record_id, prediction, unnest(range(11)) AS schema_place,
        unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS', 'RestingECG',
            'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope']) AS feature,
        unnest([age, sex_code, pain_code, resting_bp, cholesterol, fasting_bs, ecg_code, max_hr,
            angina_code, oldpeak, slope_code]) AS value,
        unnest([w_age, w_sex, w_chest_pain_type, w_resting_bp, w_cholesterol, w_fasting_bs,
            w_resting_ecg, w_max_hr, w_exercise_angina, w_oldpeak, w_st_slope]) AS weight
    FROM scored JOIN linear_models ON model_name = 'standard'
),
contributions AS (
    SELECT *, weight * (value - avg(value) OVER (PARTITION BY feature)) + 0 AS contribution
    FROM features
)
SELECT record_id,
    row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, schema_place)::INTEGER
        AS place,
    feature, contribution
FROM contributions
WHERE prediction = 1
QUALIFY place <= 3
