WITH described AS (
    SELECT *, count(*) OVER lead_up AS prior_readings,
        count(*) FILTER (prediction = 1) OVER lead_up AS prior_alerts,
        avg(resting_bp) OVER lead_up AS prior_mean_bp,
        last_value(
            CASE WHEN prediction = 0 THEN {id: record_id, time: produced_at, bp: resting_bp} END
            IGNORE NULLS
        ) OVER (PARTITION BY device_id ORDER BY produced_at, record_id) AS normal
    FROM scored
    WINDOW lead_up AS (
        PARTITION BY device_id ORDER BY epoch_us(produced_at)
        RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT record_id, device_id, prior_readings, prior_alerts, prior_mean_bp, normal.id AS last_normal_id,
    (epoch_us(produced_at) - epoch_us(normal.time)) // 1000 AS since_normal_ms,
    resting_bp::BIGINT - normal.bp AS bp_rise
FROM described
WHERE prediction = 1
