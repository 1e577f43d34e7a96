WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT user_id, date_trunc('month', registered_at)::DATE AS cohort_month FROM dim_user)
)
SELECT cohort_month,
       date_diff('month', cohort_month, date_day)::INTEGER AS months_since,
       cohort_users,
       count(DISTINCT user_id) AS paying_users,
       round((paying_users / cohort_users)::DECIMAL(38, 12), 4)::DOUBLE AS retention_rate,
       ifnull(sum(earned), 0) AS gmv_usd
FROM priced_payments JOIN members USING (user_id)
WHERE succeeded = 1 AND date_day >= cohort_month
GROUP BY cohort_month, months_since, cohort_users
