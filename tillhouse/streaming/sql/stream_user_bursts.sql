WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                           + INTERVAL 5 MINUTE AS after_pause
    FROM live_events
    WHERE user_id <> ''
)
SELECT user_id,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       count(*) AS payments,
       count(*) FILTER (status = 'failed') AS failed_payments
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS run
    FROM paused
)
GROUP BY user_id, run
HAVING count(*) >= 5
