SELECT grouping(created_month, is_weekend, category, vip_level)::INTEGER AS rollup_level,
       created_month, is_weekend, category, vip_level,
       count(*) AS payments,
       sum(succeeded)::BIGINT AS success_payments,
       count(DISTINCT user_key) FILTER (succeeded = 1) AS paying_users,
       ifnull(sum(earned), 0) AS gmv_usd
FROM (SELECT *, strftime(date_day, '%Y-%m') AS created_month FROM priced_payments)
LEFT JOIN dim_date USING (date_day)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_user USING (user_id)
GROUP BY CUBE (created_month, is_weekend, category, vip_level)
HAVING count(*) > 0
