WITH banded AS (
    SELECT device_id, prediction, sex AS sex_label, chest_pain_type AS pain_label,
        CASE WHEN age >= 70 THEN '70_plus' WHEN age >= 55 THEN '55_69' WHEN age >= 40 THEN '40_54'
            ELSE 'under_40' END AS band
    FROM scored
)
SELECT coalesce(band, '(all)') AS age_band, coalesce(sex_label, '(all)') AS sex,
    coalesce(pain_label, '(all)') AS chest_pain_type, count(*) AS readings,
    count(*) FILTER (prediction = 1) AS alerts, avg(prediction) AS alert_rate,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT device_id) FILTER (prediction = 1) AS devices_alerted
FROM banded
GROUP BY CUBE (band, sex_label, pain_label)
HAVING count(*) > 0
