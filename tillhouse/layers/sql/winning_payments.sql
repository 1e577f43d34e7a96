SELECT DISTINCT ON (payment_id) *
FROM typed_payments
ORDER BY payment_id, created_time, order_id, user_id, merchant_id, country_code, currency, amount,
         status, payment_method, created_at, paid_at
