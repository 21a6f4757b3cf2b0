SELECT topic, count(*) AS readings, count(*) FILTER (prediction = 1) AS missed_alerts,
    count(DISTINCT device_id) AS devices, max(received_at) AS last_seen
FROM assessed_payloads JOIN device_messages ON source = 'other topic' AND message_id = id
WHERE score IS NOT NULL
GROUP BY topic
