SELECT rank() OVER (ORDER BY user_id NOT IN (SELECT user_id FROM raw_users), user_id) AS user_key,
       * EXCLUDE (change_id, changed_at),
       changed_at AS last_changed_at
FROM (
    SELECT DISTINCT ON (user_id) *
    FROM cleaned_user_rows
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
