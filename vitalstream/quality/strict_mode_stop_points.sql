WITH stops AS (
    SELECT log_partition, log_offset AS stop_offset,
        list_position([sex_code, pain_code, ecg_code, angina_code, slope_code], NULL) AS place,
        ['Sex', 'ChestPainType', 'RestingECG', 'ExerciseAngina', 'ST_Slope'][place] AS feature,
        [sex, chest_pain_type, ecg_label, exercise_angina, st_slope][place] AS category
    FROM assessed
    WHERE complete AND place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) = 1
)
SELECT log_partition, stop_offset, feature, category, count(*) AS records_blocked,
    count(*) FILTER (prediction = 1) AS alerts_blocked
FROM stops JOIN assessed USING (log_partition)
WHERE log_offset >= stop_offset
GROUP BY ALL
