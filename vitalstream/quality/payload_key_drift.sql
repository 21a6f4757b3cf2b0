WITH known AS (
    SELECT unnest(['Age', 'Sex', 'ChestPainType', 'RestingBP', 'Cholesterol', 'FastingBS',
        'RestingECG', 'MaxHR', 'ExerciseAngina', 'Oldpeak', 'ST_Slope', 'DEVICE_ID']) AS schema_key
)
SELECT json_key, count(*) AS records, count(DISTINCT device_id) AS devices,
    min(produced_at) AS first_seen, max(produced_at) AS last_seen, min(schema_key) AS resembles
FROM (SELECT device_id, produced_at, unnest(map_keys(json_types)) AS json_key FROM assessed)
LEFT JOIN known ON lower(schema_key) = lower(json_key) AND strlen(json_key) = length(json_key)
WHERE json_key IS DISTINCT FROM schema_key
GROUP BY json_key
