WITH windows AS (
    SELECT record_id, device_id, produced_at, sum(prediction) OVER five >= 3 AS is_sustained,
        min(record_id) FILTER (prediction = 1) OVER five AS first_alert_id
    FROM scored
    WINDOW five AS (PARTITION BY device_id ORDER BY record_id ROWS 4 PRECEDING)
),
onsets AS (
    FROM windows
    QUALIFY is_sustained
        AND NOT lag(is_sustained, 1, false) OVER (PARTITION BY device_id ORDER BY record_id)
)
SELECT record_id, device_id, produced_at, first_alert_id,
    row_number() OVER (PARTITION BY device_id ORDER BY record_id) AS escalation_no
FROM onsets
