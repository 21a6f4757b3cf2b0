SELECT record_id, produced_at, vitals_score AS score,
    nullif(try(decode(record_key)), 'device_id') AS key_token
FROM assessed
WHERE device_id IS NULL AND vitals_score > 0
