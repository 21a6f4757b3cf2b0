WITH marked AS (
    SELECT *, produced_at > lag(produced_at) OVER in_order + INTERVAL 30 SECONDS AS opens
    FROM assessed
    WHERE device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY produced_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY device_id ORDER BY produced_at, record_id) AS session_no
    FROM marked
)
SELECT device_id, min(produced_at) AS started_at, max(produced_at) AS ended_at, count(*) AS records,
    count(score) AS scored, count(*) FILTER (prediction = 1) AS alerts
FROM numbered
GROUP BY device_id, session_no
