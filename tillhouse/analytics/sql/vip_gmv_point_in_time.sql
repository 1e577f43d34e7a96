SELECT past.vip_level AS vip_level_then,
       present.vip_level AS vip_level_now,
       count(*) AS payments,
       count(DISTINCT present.user_id) AS paying_users,
       ifnull(sum(earned), 0) AS gmv_usd
FROM priced_payments AS p
LEFT JOIN dim_user_history AS past
    ON past.user_id = p.user_id
    AND p.created_at >= ifnull(past.valid_from, '-infinity')
    AND p.created_at < ifnull(past.valid_to, 'infinity')
LEFT JOIN dim_user_history AS present ON present.user_id = p.user_id AND present.is_current
GROUP BY ALL
