WITH gaps AS (
    SELECT *,
        list_filter([
            CASE WHEN age IS NULL THEN 'Age' END, CASE WHEN sex IS NULL THEN 'Sex' END,
            CASE WHEN chest_pain_type IS NULL THEN 'ChestPainType' END,
            CASE WHEN resting_bp IS NULL THEN 'RestingBP' END,
            CASE WHEN cholesterol IS NULL THEN 'Cholesterol' END,
            CASE WHEN fasting_bs IS NULL THEN 'FastingBS' END,
            CASE WHEN resting_ecg IS NULL THEN 'RestingECG' END,
            CASE WHEN max_hr IS NULL THEN 'MaxHR' END,
            CASE WHEN exercise_angina IS NULL THEN 'ExerciseAngina' END,
            CASE WHEN oldpeak IS NULL OR isnan(oldpeak) THEN 'Oldpeak' END,
            CASE WHEN st_slope IS NULL THEN 'ST_Slope' END
        ], lambda key: key IS NOT NULL) AS missing
    FROM assessed
    WHERE device_id IS NOT NULL
)
SELECT *, (score > 0)::INTEGER AS prediction
FROM (
    SELECT g.record_id, g.device_id, d.record_id AS donor_id,
        array_to_string(missing, ',') AS filled_fields,
        intercept + w_age * coalesce(g.age, d.age)
            + w_sex * if(g.sex IS NULL, d.sex_code, g.sex_code)
            + w_chest_pain_type * if(g.chest_pain_type IS NULL, d.pain_code, g.pain_code)
            + w_resting_bp * coalesce(g.resting_bp, d.resting_bp)
            + w_cholesterol * coalesce(g.cholesterol, d.cholesterol)
            + w_fasting_bs * coalesce(g.fasting_bs, d.fasting_bs)
            + w_resting_ecg * if(g.resting_ecg IS NULL, d.ecg_code, g.ecg_code)
            + w_max_hr * coalesce(g.max_hr, d.max_hr)
            + w_exercise_angina * if(g.exercise_angina IS NULL, d.angina_code, g.angina_code)
            + w_oldpeak * if('Oldpeak' IN missing, d.oldpeak, g.oldpeak::DOUBLE)
            + w_st_slope * if(g.st_slope IS NULL, d.slope_code, g.slope_code) AS score
    FROM gaps g
    ASOF JOIN scored d ON d.device_id = g.device_id AND d.record_id < g.record_id
    JOIN linear_models ON model_name = 'standard'
    WHERE len(missing) BETWEEN 1 AND 10 AND isinf(g.oldpeak) IS NOT TRUE
        AND d.produced_at BETWEEN g.produced_at - INTERVAL 30 SECONDS AND g.produced_at
)
WHERE score IS NOT NULL
