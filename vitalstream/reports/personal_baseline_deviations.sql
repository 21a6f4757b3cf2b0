WITH watched AS (
    SELECT record_id, device_id, produced_at, prediction,
        unnest(['RestingBP', 'MaxHR']) AS feature, unnest([resting_bp, max_hr]) AS observed
    FROM scored
),
baselines AS (
    SELECT *, count(*) OVER baseline AS n, sum(observed) OVER baseline AS total,
        sum(observed::HUGEINT * observed) OVER baseline AS squares,
        stddev_pop(observed) OVER baseline AS baseline_stddev
    FROM watched
    WINDOW baseline AS (
        PARTITION BY device_id, feature ORDER BY produced_at, record_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT record_id, feature, device_id, observed, total / n AS baseline_mean, baseline_stddev, prediction
FROM baselines
WHERE n = 30 AND n * squares > total * total
    AND (n * observed - total) * (n * observed - total) > 16 * (n * squares - total * total)
