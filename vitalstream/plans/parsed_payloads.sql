-- Every log record, and every device message that is text, with its reading.
WITH payloads AS (
    SELECT 'log' AS source, record_id AS id, try(decode(record_value)) AS text
    FROM heartbeat_records
    UNION ALL
    SELECT if(topic = 'watch/heartbeat', 'broker', 'other topic'), message_id,
        try(decode(payload)) AS text
    FROM device_messages
    WHERE text IS NOT NULL
),
objects AS (
    SELECT *,
        CASE WHEN json_valid(text) THEN text ELSE replace(text, '''', '"') END AS requoted,
        coalesce(try(json_type(requoted)) = 'OBJECT', false) AS readable
    FROM payloads
),
members AS (
    SELECT o.source, o.id, m.key, m.type, m.value ->> '$' AS value
    FROM objects o, json_each(CASE WHEN o.readable THEN o.requoted ELSE '{}' END) m
    QUALIFY row_number() OVER (PARTITION BY o.source, o.id, m.key ORDER BY m.id DESC) = 1
),
typed AS (
    SELECT *,
        CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS INTEGER) END AS whole,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR value IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(value AS FLOAT) END AS number
    FROM members
),
fields AS (
    SELECT source, id,
        map(list(key), list(type)) AS json_types,
        max(whole) FILTER (key = 'Age') AS age,
        max(value) FILTER (key = 'Sex') AS sex,
        max(value) FILTER (key = 'ChestPainType') AS chest_pain_type,
        max(whole) FILTER (key = 'RestingBP') AS resting_bp,
        max(whole) FILTER (key = 'Cholesterol') AS cholesterol,
        max(whole) FILTER (key = 'FastingBS') AS fasting_bs,
        max(value) FILTER (key = 'RestingECG') AS resting_ecg,
        max(whole) FILTER (key = 'MaxHR') AS max_hr,
        max(value) FILTER (key = 'ExerciseAngina') AS exercise_angina,
        max(number) FILTER (key = 'Oldpeak') AS oldpeak,
        max(value) FILTER (key = 'ST_Slope') AS st_slope,
        max(value) FILTER (key = 'DEVICE_ID') AS device_id
    FROM typed
    GROUP BY source, id
)
SELECT * EXCLUDE (requoted) FROM objects LEFT JOIN fields USING (source, id)
