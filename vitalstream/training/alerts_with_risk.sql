SELECT record_id, device_id, produced_at, score,
    coalesce(risk, (SELECT min(risk) FROM calibrate_scores)) AS risk
FROM scored ASOF LEFT JOIN calibrate_scores ON score_from <= score
WHERE prediction = 1
