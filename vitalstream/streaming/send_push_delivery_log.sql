WITH calls AS (
    SELECT request_id, device_id,
        CASE
            WHEN EXISTS (
                FROM service_outages
                WHERE service_name = 'gateway' AND started_at <= received_at
                    AND (ended_at IS NULL OR received_at < ended_at)
            ) THEN 'unavailable'
            WHEN (
                SELECT arg_max(is_issued, (changed_at, change_id))
                FROM token_events WHERE token = device_id AND changed_at <= received_at
            ) IS NOT TRUE THEN 'unregistered'
        END AS error_code
    FROM checked_requests
    WHERE is_valid
)
SELECT request_id, device_id AS token, error_code IS NULL AS ok, error_code,
    CASE WHEN ok THEN 'stand-in/request-' || request_id END AS gateway_message_id
FROM calls
