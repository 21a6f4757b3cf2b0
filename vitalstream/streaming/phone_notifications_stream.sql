SELECT DISTINCT push_id, device_id, received_at,
    coalesce(notification.title, 'Heart Attack Alert') AS title,
    coalesce(notification.body, 'Immediate medical attention required!') AS body
FROM phone_messages
WHERE notification IS NOT NULL
