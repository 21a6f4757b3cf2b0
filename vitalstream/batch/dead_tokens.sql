WITH refusals AS (
    SELECT token, count(*) FILTER (error_code = 'unregistered') AS refused,
        count(*) FILTER (ok) AS delivered, max(received_at) AS refused_at
    FROM send_push_delivery_log JOIN alert_requests USING (request_id)
    WHERE error_code IS DISTINCT FROM 'unavailable'
    GROUP BY token
    HAVING NOT last(ok ORDER BY received_at, request_id)
)
SELECT token, refused, delivered, nullif(current_token, token) AS successor
FROM refusals r LEFT JOIN token_families USING (token)
WHERE (
    SELECT arg_max(is_issued, (changed_at, change_id))
    FROM token_events e WHERE e.token = r.token AND changed_at > refused_at
) IS NOT TRUE
