SELECT message_id, 'heartbeat' AS topic, 'device_id' AS record_key,
    try(decode(payload)) AS record_value
FROM device_messages
WHERE device_messages.topic = 'watch/heartbeat' AND record_value IS NOT NULL
