WITH measures AS (
    SELECT record_id, prediction,
        unnest(['Age', 'RestingBP', 'Cholesterol', 'FastingBS', 'MaxHR', 'Oldpeak']) AS feature,
        unnest([age, resting_bp, cholesterol, fasting_bs, max_hr, oldpeak]) AS observed
    FROM (FROM scored UNION ALL BY NAME FROM usable_exams)
),
ranges AS (
    SELECT feature, min(observed) AS exam_min, max(observed) AS exam_max
    FROM measures WHERE record_id IS NULL GROUP BY feature
)
SELECT record_id, feature, observed, exam_min, exam_max, prediction
FROM measures JOIN ranges USING (feature)
WHERE observed < exam_min OR observed > exam_max
