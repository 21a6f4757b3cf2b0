SELECT request_id, r.device_id, push_id,
    floor((epoch_us(m.received_at) - epoch_us(r.received_at)) / 1000)::BIGINT AS latency_ms,
    push_id IS NOT NULL AS reached
FROM checked_requests r
LEFT JOIN (FROM phone_messages WHERE notification IS NOT NULL) m ON m.device_id = r.device_id
    AND sent_at BETWEEN r.received_at AND r.received_at + INTERVAL 10 SECONDS
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at, push_id) = 1
