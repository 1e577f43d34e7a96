SELECT *, round((gmv_usd / nullif(paying_users, 0))::DECIMAL(38, 7), 2)::DOUBLE AS gmv_per_user
FROM (
    SELECT vip_level,
           count(DISTINCT user_key) AS paying_users,
           count(payment_id) AS payments,
           sum(earned) AS gmv_usd
    FROM priced_payments LEFT JOIN dim_user USING (user_id)
    GROUP BY ALL
)
