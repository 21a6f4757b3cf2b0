SELECT device_id, count(*) FILTER (n >= 10) AS profiles,
    first(age ORDER BY n DESC, age, sex) AS main_age, first(sex ORDER BY n DESC, age, sex) AS main_sex,
    sum(n)::BIGINT AS readings, (sum(n) - max(n))::BIGINT AS other_readings
FROM (SELECT device_id, age, sex, count(*) AS n FROM assessed WHERE complete GROUP BY ALL)
GROUP BY device_id
HAVING profiles >= 2
