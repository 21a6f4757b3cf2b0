SELECT *
FROM (
    SELECT record_id, log_partition, log_offset, produced_at,
        octet_length(record_value)::INTEGER AS value_bytes,
        CASE
            WHEN day >= (SELECT max(day) FROM assessed) - 2 THEN 'recent'
            WHEN prediction = 1 THEN 'alert'
            WHEN EXISTS (
                FROM alerts a
                WHERE a.device_id = r.device_id
                    AND a.produced_at BETWEEN r.produced_at AND r.produced_at + INTERVAL 300 SECONDS
            ) THEN 'lead_up'
        END AS kept_as
    FROM assessed r
)
WHERE kept_as IS NOT NULL
