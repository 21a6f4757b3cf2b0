-- Every posted request with its acceptable fields, and the keys of the others.
WITH members AS (
    SELECT request_id, m.key, m.type, m.value ->> '$' AS value
    FROM alert_requests,
        json_each(CASE WHEN try(json_type(request_body)) = 'OBJECT' THEN request_body ELSE '{}' END) m
    QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
),
typed AS (
    SELECT request_id, key,
        CASE WHEN type = 'VARCHAR' THEN value END AS text,
        CASE
            WHEN type = 'BOOLEAN' THEN (value = 'true')::DOUBLE
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(value AS DOUBLE)
        END AS number,
        CASE WHEN abs(number) < 1e15 AND number = floor(number) THEN number::BIGINT END AS whole
    FROM members
),
fields AS (
    SELECT request_id, received_at,
        max(whole) FILTER (key = 'Age') AS age,
        max(text) FILTER (key = 'Sex') AS sex,
        max(text) FILTER (key = 'ChestPainType') AS chest_pain_type,
        max(whole) FILTER (key = 'RestingBP') AS resting_bp,
        max(whole) FILTER (key = 'Cholesterol') AS cholesterol,
        max(whole) FILTER (key = 'FastingBS') AS fasting_bs,
        max(text) FILTER (key = 'RestingECG') AS resting_ecg,
        max(whole) FILTER (key = 'MaxHR') AS max_hr,
        max(text) FILTER (key = 'ExerciseAngina') AS exercise_angina,
        max(number) FILTER (key = 'Oldpeak' AND isfinite(number)) AS oldpeak,
        max(text) FILTER (key = 'ST_Slope') AS st_slope,
        max(text) FILTER (key = 'DEVICE_ID') AS device_id,
        max(whole) FILTER (key = 'prediction') AS prediction
    FROM alert_requests LEFT JOIN typed USING (request_id)
    GROUP BY request_id, received_at
)
SELECT *,
    concat_ws(',',
        if(age IS NULL, 'Age', NULL), if(sex IS NULL, 'Sex', NULL),
        if(chest_pain_type IS NULL, 'ChestPainType', NULL), if(resting_bp IS NULL, 'RestingBP', NULL),
        if(cholesterol IS NULL, 'Cholesterol', NULL), if(fasting_bs IS NULL, 'FastingBS', NULL),
        if(resting_ecg IS NULL, 'RestingECG', NULL), if(max_hr IS NULL, 'MaxHR', NULL),
        if(exercise_angina IS NULL, 'ExerciseAngina', NULL), if(oldpeak IS NULL, 'Oldpeak', NULL),
        if(st_slope IS NULL, 'ST_Slope', NULL), if(device_id IS NULL, 'DEVICE_ID', NULL),
        if(prediction IS NULL, 'prediction', NULL)
    ) AS bad_fields,
    bad_fields = '' AS is_valid
FROM fields
