SELECT payment_id, user_id, merchant_id, p.created_at,
       u.registered_at AS user_since, m.created_at AS merchant_since
FROM silver_payments AS p
LEFT JOIN silver_users AS u USING (user_id)
LEFT JOIN silver_merchants AS m USING (merchant_id)
WHERE p.created_at < user_since OR p.created_at < merchant_since
