SELECT payment_id, payment_key, user_id, u.user_key, u.user_key IS NOT NULL AS repaired
FROM fct_payments AS f
JOIN silver_payments USING (payment_id)
LEFT JOIN dim_user_upsert AS u USING (user_id)
WHERE f.user_key IS NULL
