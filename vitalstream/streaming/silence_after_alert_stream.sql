SELECT record_id, device_id, produced_at,
    lead(produced_at) OVER (PARTITION BY device_id ORDER BY produced_at, record_id) AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(produced_at)) // 1000 AS silence_ms
FROM assessed
QUALIFY prediction = 1 AND produced_at + INTERVAL 60 SECONDS
    < coalesce(resumed_at, (SELECT max(produced_at) FROM heartbeat_records))
