WITH weeks AS (
    SELECT exam_id, heart_disease, count(record_id) AS readings,
        count(*) FILTER (prediction = 1) AS raised,
        max(epoch_us(examined_at) - epoch_us(produced_at)) FILTER (prediction = 1) // 1000 AS lead_ms
    FROM (SELECT DISTINCT * FROM clinic_exams) e
    LEFT JOIN scored s ON s.device_id = e.device_id
        AND produced_at >= examined_at - INTERVAL 168 HOURS AND produced_at < examined_at
    WHERE e.device_id IS NOT NULL AND examined_at IS NOT NULL AND heart_disease IN (0, 1)
    GROUP BY exam_id, heart_disease
)
SELECT exam_id, readings, raised AS alerts, lead_ms,
    CASE
        WHEN readings = 0 THEN 'unmonitored'
        WHEN heart_disease = 1 THEN if(raised > 0, 'caught', 'missed')
        ELSE if(raised > 0, 'false_alarm', 'quiet')
    END AS verdict
FROM weeks
