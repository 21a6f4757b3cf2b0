WITH RECURSIVE links AS (
    SELECT a.token, b.token AS other FROM token_events a JOIN token_events b USING (change_id)
),
connected AS (
    SELECT token, token AS member FROM token_events
    UNION
    SELECT connected.token, links.other FROM connected JOIN links ON links.token = member
)
SELECT connected.token, min(member) AS family_id, count(DISTINCT member) AS family_size,
    last(new_token ORDER BY changed_at, change_id) AS current_token
FROM connected JOIN token_events ON token_events.token = member
GROUP BY connected.token
