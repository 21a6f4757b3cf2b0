WITH switches AS (
    FROM token_events
    QUALIFY is_issued <> lag(is_issued, 1, false)
        OVER (PARTITION BY token ORDER BY changed_at, change_id)
)
SELECT token, change_id AS opened_by, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, lead(new_token) OVER in_order AS replaced_by
FROM switches
WINDOW in_order AS (PARTITION BY token ORDER BY changed_at, change_id)
QUALIFY is_issued
