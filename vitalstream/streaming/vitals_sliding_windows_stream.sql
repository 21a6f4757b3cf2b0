SELECT device_id, to_timestamp((floor(epoch(produced_at) / 20) - slides) * 20) AS window_start,
    count(*) AS readings, count(*) FILTER (prediction = 1) AS alerts, avg(resting_bp) AS mean_bp,
    max(max_hr) AS peak_hr, max(oldpeak) AS peak_oldpeak
FROM scored, range(3) earlier(slides)
GROUP BY device_id, window_start
