SELECT date_trunc('hour', e.created_at) AS hour_start, category, vip_level,
       count(*) AS payments,
       count(*) FILTER (status = 'success') AS success_payments,
       ifnull(sum(amount_usd) FILTER (status = 'success'), 0) AS gmv_usd,
       ifnull(sum(amount_usd) FILTER (status = 'refunded'), 0) AS refund_amount_usd
FROM live_events AS e
LEFT JOIN silver_merchants USING (merchant_id)
LEFT JOIN silver_users USING (user_id)
GROUP BY ALL
