WITH binned AS (
    SELECT day,
        unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS', 'RestingECG',
            'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope']) AS feature,
        floor(unnest(features) / unnest([10, 1, 1, 10, 25, 1, 1, 10, 1, 0.5, 1])) AS bin
    FROM (
        SELECT day, [age, sex_code, pain_code, resting_bp, cholesterol, fasting_bs, ecg_code, max_hr,
            angina_code, oldpeak, slope_code] AS features
        FROM scored
        UNION ALL
        SELECT NULL, features FROM usable_exams
    )
),
counts AS (
    SELECT reading_date, feature, bin, coalesce(sum(n) FILTER (day IS NOT NULL), 0) AS live,
        coalesce(sum(n) FILTER (day IS NULL), 0) AS exams
    FROM (SELECT DISTINCT day AS reading_date FROM scored)
    JOIN (SELECT *, count(*) AS n FROM binned GROUP BY ALL) ON day = reading_date OR day IS NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, (live + 0.5) / sum(live + 0.5) OVER whole AS p,
        (exams + 0.5) / sum(exams + 0.5) OVER whole AS e
    FROM counts
    WINDOW whole AS (PARTITION BY reading_date, feature)
)
SELECT reading_date, feature, sum(live)::BIGINT AS readings, count(*) AS bins,
    sum((p - e) * ln(p / e)) AS psi
FROM shares
GROUP BY reading_date, feature
HAVING sum(exams) > 0
