-- Every log record with its reading, its assessment and its UTC day.
SELECT r.*, p.* EXCLUDE (source, id), make_timestamp(epoch_us(r.produced_at))::DATE AS day
FROM heartbeat_records r
JOIN assessed_payloads p ON p.source = 'log' AND p.id = r.record_id
