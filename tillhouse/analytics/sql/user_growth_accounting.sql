WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM silver_payments
    WHERE status = 'success' AND user_id <> '' AND created_at IS NOT NULL
), expected AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS paid_before
    FROM active
)
SELECT month_start,
       count(first_month) AS paying_users,
       count(*) FILTER (first_month = month_start) AS new_users,
       count(first_month) FILTER (paid_before) AS retained_users,
       count(*) FILTER (first_month < month_start AND paid_before IS NULL) AS returned_users,
       count(*) FILTER (first_month IS NULL) AS lost_users
FROM active FULL JOIN expected USING (user_id, month_start)
WHERE month_start <= (SELECT max(created_at) FROM silver_payments)
GROUP BY month_start
