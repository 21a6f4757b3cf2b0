SELECT device_id, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM assessed
WHERE device_id IS NOT NULL
GROUP BY device_id
QUALIFY estimated_records * 100 > total_records
