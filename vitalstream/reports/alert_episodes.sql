WITH marked AS (
    SELECT *,
        lag(prediction) OVER in_order = 0
            OR produced_at > lag(produced_at) OVER in_order + INTERVAL 30 SECONDS AS opens,
        coalesce(lead(produced_at) OVER in_order <= produced_at + INTERVAL 30 SECONDS, false)
            AS is_followed
    FROM scored
    WINDOW in_order AS (PARTITION BY device_id ORDER BY produced_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY device_id ORDER BY produced_at, record_id) AS episode_no
    FROM marked
    WHERE prediction = 1
)
SELECT first(record_id ORDER BY produced_at, record_id) AS first_record_id, device_id,
    min(produced_at) AS started_at, max(produced_at) AS ended_at, count(*) AS alerts,
    max(score) AS peak_score,
    first(record_id ORDER BY score DESC, produced_at, record_id) AS peak_record_id,
    last(is_followed ORDER BY produced_at, record_id) AS recovered
FROM numbered
GROUP BY device_id, episode_no
