WITH RECURSIVE states AS (
    SELECT *, lead(changed_at, 1, 'infinity')
        OVER (PARTITION BY token ORDER BY changed_at, change_id) AS ended_at
    FROM token_events
),
walk AS (
    SELECT record_id, device_id, produced_at, device_id AS at_token, 0 AS hops FROM alerts
    UNION ALL
    SELECT record_id, device_id, produced_at, new_token, hops + 1
    FROM walk JOIN states ON token = at_token AND changed_at <= produced_at AND produced_at < ended_at
    WHERE NOT is_issued
),
ends AS (FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY record_id))
SELECT record_id, device_id,
    CASE WHEN hops = 0 THEN 'unknown' WHEN at_token IS NULL THEN 'withdrawn' ELSE 'rerouted' END
        AS outcome,
    CASE WHEN hops > 0 THEN at_token END AS target_token, hops
FROM ends
WHERE hops > 0 OR NOT EXISTS (FROM states WHERE token = device_id AND changed_at <= produced_at)
