SELECT record_id, make_timestamp(epoch_us(produced_at))::DATE AS log_date, log_partition, log_offset,
    octet_length(record_value)::INTEGER AS value_bytes
FROM heartbeat_records
