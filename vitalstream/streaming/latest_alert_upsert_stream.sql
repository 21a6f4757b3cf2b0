SELECT * EXCLUDE (alert_id), count(*) OVER (PARTITION BY device_id) AS alerts
FROM alerts
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY produced_at DESC, record_id DESC) = 1
