SELECT device_id, day AS reading_date, count(*) AS readings,
    count(*) FILTER (prediction = 1) AS alerts, avg(resting_bp) AS mean_bp, avg(max_hr) AS mean_hr,
    stddev_samp(resting_bp) AS stddev_bp, max(score) AS max_score,
    min(produced_at) FILTER (prediction = 1) AS first_alert_at
FROM scored
GROUP BY device_id, day
