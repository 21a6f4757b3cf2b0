SELECT * EXCLUDE (alert_id, produced_at) FROM alerts
