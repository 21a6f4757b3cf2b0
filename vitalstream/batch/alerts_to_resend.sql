WITH recoveries AS (
    SELECT ended_at AS back_at
    FROM service_outages o
    WHERE service_name = 'notifier' AND NOT EXISTS (
        FROM service_outages other
        WHERE other.service_name = 'notifier' AND other.started_at <= o.ended_at
            AND (other.ended_at IS NULL OR o.ended_at < other.ended_at)
    )
),
lost AS (
    SELECT record_id, device_id, produced_at,
        (SELECT min(back_at) FROM recoveries WHERE back_at > produced_at + INTERVAL 300 SECONDS)
            AS resend_at
    FROM alerts
    WHERE record_id IN (SELECT record_id FROM post_alerts_with_receipts WHERE NOT ok)
)
SELECT last(record_id ORDER BY produced_at, record_id) AS record_id, device_id, resend_at,
    (epoch_us(resend_at) - epoch_us(max(produced_at))) // 1000 AS stale_ms, count(*) AS alerts_lost
FROM lost
GROUP BY device_id, resend_at
