WITH RECURSIVE sent AS (
    SELECT device_id, min(record_id) AS sent_id, arg_min(produced_at, record_id) AS sent_at
    FROM alerts
    GROUP BY device_id
    UNION ALL
    SELECT device_id, min(record_id), arg_min(produced_at, record_id)
    FROM sent JOIN alerts USING (device_id)
    WHERE record_id > sent_id AND produced_at >= sent_at + INTERVAL 60 SECONDS
    GROUP BY device_id
)
SELECT record_id, alerts.device_id, produced_at, sent_id = record_id AS is_sent,
    nullif(sent_id, record_id) AS held_by
FROM alerts ASOF JOIN sent ON sent.device_id = alerts.device_id AND sent_id <= record_id
