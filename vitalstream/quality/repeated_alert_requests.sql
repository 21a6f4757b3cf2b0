SELECT request_id, lag(request_id) OVER same AS previous_request_id, device_id,
    (epoch_us(received_at) - epoch_us(lag(received_at) OVER same)) // 1000 AS gap_ms
FROM checked_requests
WHERE is_valid
WINDOW same AS (
    PARTITION BY age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr,
        exercise_angina, oldpeak, st_slope, device_id, prediction
    ORDER BY received_at, request_id
)
QUALIFY received_at <= lag(received_at) OVER same + INTERVAL 24 HOURS
