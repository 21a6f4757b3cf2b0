WITH calls AS (
    SELECT record_id, attempt, produced_at + to_seconds(delay) AS called_at
    FROM alerts, (VALUES (1, 0), (2, 30), (3, 300)) schedule(attempt, delay)
),
successes AS (
    SELECT record_id, min(attempt) AS attempt, min(called_at) AS delivered_at
    FROM calls
    WHERE NOT EXISTS (
        FROM service_outages
        WHERE service_name = 'notifier' AND started_at <= called_at
            AND (ended_at IS NULL OR called_at < ended_at)
    )
    GROUP BY record_id
)
SELECT record_id, alert_id, device_id,
    coalesce(attempt, 3) AS attempts, attempt IS NOT NULL AS ok, delivered_at,
    CASE WHEN attempt IS NULL THEN 'unavailable' END AS error_code
FROM alerts LEFT JOIN successes USING (record_id)
