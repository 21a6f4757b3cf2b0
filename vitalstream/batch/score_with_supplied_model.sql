WITH RECURSIVE walk AS (
    SELECT record_id, node_id FROM scored, forest_nodes WHERE node_id = root_id
    UNION ALL
    SELECT record_id,
        CASE WHEN threshold >= CASE feature
            WHEN 'Age' THEN age WHEN 'Sex' THEN sex_code WHEN 'ChestPainType' THEN pain_code
            WHEN 'RestingBP' THEN resting_bp WHEN 'Cholesterol' THEN cholesterol
            WHEN 'FastingBS' THEN fasting_bs WHEN 'RestingECG' THEN ecg_code WHEN 'MaxHR' THEN max_hr
            WHEN 'ExerciseAngina' THEN angina_code WHEN 'Oldpeak' THEN oldpeak ELSE slope_code
        END THEN left_id ELSE right_id END
    FROM walk JOIN forest_nodes USING (node_id) JOIN scored USING (record_id)
    WHERE feature <> ''
)
SELECT record_id, device_id, avg(positive_share) AS probability,
    (probability > 0.5)::INTEGER AS prediction
FROM walk JOIN forest_nodes USING (node_id) JOIN scored USING (record_id)
WHERE feature = ''
GROUP BY record_id, device_id
