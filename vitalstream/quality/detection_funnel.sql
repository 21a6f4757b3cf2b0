SELECT grain, to_timestamp(floor(epoch(produced_at) / seconds) * seconds) AS period_start,
    count(*) AS records, count(*) FILTER (readable) AS readable,
    count(*) FILTER (complete) AS complete, count(score) AS scored,
    count(*) FILTER (prediction = 1) AS alerts,
    count(DISTINCT device_id) FILTER (prediction = 1) AS devices_alerted
FROM assessed, (VALUES ('hour', 3600), ('day', 86400)) grains(grain, seconds)
GROUP BY grain, period_start
