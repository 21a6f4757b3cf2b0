WITH pieces AS (
    SELECT device_id, make_timestamp(epoch_us(started_at)) AS first_at,
        make_timestamp(epoch_us(ended_at)) AS last_at
    FROM device_sessions_stream
),
lengths AS (
    SELECT device_id, midnight::DATE AS reading_date,
        (epoch_us(least(last_at, midnight + INTERVAL 24 HOURS))
            - epoch_us(greatest(first_at, midnight))) // 1000 AS length_ms
    FROM pieces, generate_series(first_at::DATE::TIMESTAMP, last_at, INTERVAL 24 HOURS) days(midnight)
)
SELECT device_id, reading_date, count(*) AS sessions, sum(length_ms)::BIGINT AS worn_ms,
    max(length_ms) AS longest_ms
FROM lengths
GROUP BY device_id, reading_date
