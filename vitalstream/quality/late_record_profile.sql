WITH records AS (
    SELECT *, epoch_us(max(produced_at) OVER so_far) - epoch_us(produced_at) AS lateness
    FROM assessed
    WINDOW so_far AS (PARTITION BY log_partition ORDER BY log_offset)
)
SELECT allowance_seconds, count(record_id) AS late_records,
    count(*) FILTER (prediction = 1) AS late_alerts,
    count(DISTINCT device_id) FILTER (prediction = 1) AS devices_affected
FROM (SELECT unnest([0, 1, 10, 60, 600, 3600, 86400]) AS allowance_seconds)
LEFT JOIN records ON lateness > allowance_seconds::BIGINT * 1000000
GROUP BY allowance_seconds
