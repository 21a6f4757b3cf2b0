WITH weights AS (
    SELECT unnest(range(1, 12)) AS schema_place,
        unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS', 'RestingECG',
            'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope']) AS feature,
        unnest([w_age, w_sex, w_chest_pain_type, w_resting_bp, w_cholesterol, w_fasting_bs,
            w_resting_ecg, w_max_hr, w_exercise_angina, w_oldpeak, w_st_slope]) AS weight
    FROM linear_models
    WHERE model_name = 'standard'
),
scores AS (
    SELECT feature, heart_disease, score - weight * features[schema_place] AS score
    FROM usable_exams, weights
    UNION ALL
    SELECT 'none', heart_disease, score FROM usable_exams
),
aucs AS (
    SELECT feature,
        (sum(mid_rank * heart_disease) - sum(heart_disease) * (sum(heart_disease) + 1) / 2)
            / nullif(sum(heart_disease) * sum(1 - heart_disease), 0) AS auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM scores
        WINDOW rising AS (PARTITION BY feature ORDER BY score)
    )
    GROUP BY feature
)
SELECT feature, (SELECT auc FROM aucs WHERE feature = 'none') AS auc_full, auc AS auc_without,
    row_number() OVER (ORDER BY auc, schema_place)::INTEGER AS place
FROM weights LEFT JOIN aucs USING (feature)
