SELECT message_id, received_at, try(decode(payload)) AS text
FROM device_messages
WHERE topic = 'watch/heartbeat'
