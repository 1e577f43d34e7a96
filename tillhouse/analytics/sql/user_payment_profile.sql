WITH habits AS (
    SELECT user_id, first(payment_method ORDER BY n DESC, payment_method) AS preferred_method
    FROM (SELECT user_id, payment_method, sum(succeeded) AS n FROM priced_payments GROUP BY ALL)
    WHERE n > 0
    GROUP BY ALL
), totals AS (
    SELECT user_id, vip_level,
           count(payment_id) AS payments,
           count(*) FILTER (succeeded = 1) AS success_payments,
           ifnull(sum(earned), 0) AS gmv_usd,
           ifnull(sum(returned), 0) AS refund_amount_usd,
           min(created_at) FILTER (succeeded = 1) AS first_success_at,
           max(created_at) FILTER (succeeded = 1) AS last_success_at
    FROM dim_user LEFT JOIN priced_payments USING (user_id)
    GROUP BY ALL
)
SELECT totals.*,
       ((SELECT max(date_day) FROM dim_date) - last_success_at::DATE)::INTEGER AS recency_days,
       preferred_method
FROM totals LEFT JOIN habits USING (user_id)
