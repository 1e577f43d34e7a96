SELECT user_id,
       (row_number() OVER in_time)::INTEGER AS version_no,
       vip_level,
       changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to,
       lead(changed_at) OVER in_time IS NULL AS is_current
FROM (
    SELECT *
    FROM (SELECT DISTINCT ON (user_id, changed_at) * FROM cleaned_user_rows ORDER BY change_id DESC)
    QUALIFY vip_level IS DISTINCT FROM
            lag(vip_level) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
