SELECT message_id, record_id, (epoch_us(produced_at) - epoch_us(received_at)) // 1000 AS delay_ms,
    record_id IS NULL AS is_lost
FROM device_messages m
LEFT JOIN heartbeat_records ON record_value = payload
    AND produced_at BETWEEN received_at AND received_at + INTERVAL 30 SECONDS
WHERE m.topic = 'watch/heartbeat' AND try(decode(payload)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY produced_at, record_id) = 1
