SELECT record_id, octet_length(record_value)::INTEGER AS value_bytes, try(decode(record_value)) AS text
FROM heartbeat_records
