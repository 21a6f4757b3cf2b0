WITH devices AS (
    SELECT day, device_id, count(*) FILTER (prediction = 1) AS raised, count(*) AS readings
    FROM scored
    GROUP BY day, device_id
)
SELECT day AS alert_date,
    row_number() OVER (PARTITION BY day ORDER BY raised DESC, device_id)::INTEGER AS place,
    device_id, raised AS alerts, readings, raised / sum(raised) OVER (PARTITION BY day) AS share_of_day
FROM devices
WHERE raised > 0
QUALIFY place <= 10
