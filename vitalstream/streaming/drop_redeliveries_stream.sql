SELECT message_id, received_at, packet_no, octet_length(payload)::INTEGER AS payload_bytes
FROM device_messages m
WHERE topic = 'watch/heartbeat' AND NOT EXISTS (
    FROM device_messages earlier
    WHERE earlier.topic = m.topic AND earlier.message_id < m.message_id
        AND earlier.packet_no = m.packet_no AND earlier.payload = m.payload
        AND abs(epoch_us(earlier.received_at) - epoch_us(m.received_at)) <= 60000000
)
