WITH hours AS (
    SELECT floor(epoch(produced_at) / 3600)::BIGINT AS hour_no, count(DISTINCT device_id) AS devices,
        count(DISTINCT device_id) FILTER (prediction = 1) AS devices_alerted
    FROM scored
    GROUP BY hour_no
)
SELECT to_timestamp(hour_no * 3600) AS hour_start, devices, devices_alerted,
    sum(devices_alerted) OVER earlier / sum(devices) OVER earlier AS baseline_share,
    coalesce(
        devices_alerted >= 3 AND 2 * devices_alerted * sum(devices) OVER earlier
            > 3 * devices * sum(devices_alerted) OVER earlier,
        false
    ) AS is_surge
FROM hours
WINDOW earlier AS (ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
