SELECT rank() OVER (ORDER BY payment_id) AS payment_key, payment_id, user_key, merchant_key,
       replace(date_day::VARCHAR, '-', '')::INTEGER AS date_key, currency_key, order_id,
       country_code, currency, amount, amount_usd, status, payment_method, created_at, paid_at
FROM priced_payments
LEFT JOIN (SELECT user_id, user_key FROM dim_user) USING (user_id)
LEFT JOIN (SELECT merchant_id, merchant_key FROM dim_merchant) USING (merchant_id)
