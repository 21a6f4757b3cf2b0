WITH assessed_messages AS (
    SELECT message_id, received_at, device_id, prediction
    FROM device_messages
    LEFT JOIN (SELECT * FROM assessed_payloads WHERE source = 'broker') ON id = message_id
    WHERE topic = 'watch/heartbeat'
),
posts AS (
    SELECT message_id, min(called_at) AS posted_at
    FROM (
        SELECT message_id, received_at + to_seconds(delay) AS called_at
        FROM assessed_messages, (VALUES (0), (30), (300)) schedule(delay)
        WHERE prediction = 1
    )
    WHERE NOT EXISTS (
        FROM service_outages
        WHERE service_name = 'notifier' AND started_at <= called_at
            AND (ended_at IS NULL OR called_at < ended_at)
    )
    GROUP BY message_id
)
SELECT message_id, device_id AS token,
    CASE
        WHEN prediction IS NULL THEN 'rejected'
        WHEN prediction = 0 THEN 'normal'
        WHEN posted_at IS NULL THEN 'not_posted'
        WHEN EXISTS (
            FROM service_outages
            WHERE service_name = 'gateway' AND started_at <= posted_at
                AND (ended_at IS NULL OR posted_at < ended_at)
        ) THEN 'unavailable'
        WHEN (
            SELECT arg_max(is_issued, (changed_at, change_id))
            FROM token_events e WHERE e.token = device_id AND changed_at <= posted_at
        ) IS NOT TRUE THEN 'unregistered'
        ELSE 'sent'
    END AS outcome,
    posted_at, CASE WHEN prediction = 1 THEN sha256('heartbeat/' || message_id) END AS alert_id
FROM assessed_messages LEFT JOIN posts USING (message_id)
