SELECT quarters / 4 AS threshold,
    (SELECT count(*) FROM usable_exams WHERE score > quarters / 4 AND heart_disease = 1) AS true_pos,
    (SELECT count(*) FROM usable_exams WHERE score > quarters / 4 AND heart_disease = 0) AS false_pos,
    (SELECT avg((score > quarters / 4)::INTEGER) FROM usable_exams WHERE heart_disease = 1)
        AS sensitivity,
    (SELECT avg((score > quarters / 4)::INTEGER) FROM usable_exams WHERE heart_disease = 0)
        AS false_pos_rate,
    (SELECT avg(heart_disease) FROM usable_exams WHERE score > quarters / 4) AS positive_value,
    (SELECT count(*) FROM scored WHERE score > quarters / 4) AS log_alerts,
    (SELECT count(DISTINCT device_id) FROM scored WHERE score > quarters / 4) AS log_devices
FROM range(-24, 25) steps(quarters)
