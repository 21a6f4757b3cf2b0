WITH records AS (
    SELECT *,
        log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS step,
        count(record_key) OVER (PARTITION BY log_partition, record_key) AS key_records
    FROM heartbeat_records
)
SELECT log_partition, count(*) AS records, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps, count(DISTINCT record_key) AS distinct_keys,
    max(key_records) AS top_key_records,
    count(*) FILTER (record_key = 'device_id'::BLOB) AS constant_key_records
FROM records
GROUP BY log_partition
