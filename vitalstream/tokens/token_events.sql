-- Each distinct change once for every token that it names.
SELECT DISTINCT token, changed_at, change_id, new_token,
    token IS NOT DISTINCT FROM new_token AS is_issued
FROM (SELECT *, unnest([old_token, new_token]) AS token FROM token_changes)
WHERE token IS NOT NULL
