SELECT outage_id, service_name, count(record_id) AS alerts, count(DISTINCT device_id) AS devices,
    min(produced_at) AS first_alert_at
FROM service_outages
LEFT JOIN alerts ON produced_at >= started_at AND produced_at < coalesce(ended_at, 'infinity')
GROUP BY outage_id, service_name
