WITH numbered AS (
    SELECT *,
        (age, sex_code, pain_code, resting_bp, cholesterol, fasting_bs, ecg_code, max_hr,
            angina_code, oldpeak, slope_code) AS features,
        row_number() OVER (PARTITION BY device_id ORDER BY produced_at, record_id) AS place
    FROM scored
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY device_id, features ORDER BY place) AS run
    FROM numbered
)
SELECT arg_min(record_id, place) AS first_record_id, device_id, min(produced_at) AS started_at,
    max(produced_at) AS ended_at, count(*) AS readings, prediction
FROM runs
GROUP BY device_id, features, run, prediction
HAVING count(*) >= 10
