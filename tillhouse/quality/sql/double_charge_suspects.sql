SELECT payment_id, user_id, merchant_id, currency, amount, created_at,
       lag(payment_id) OVER alike AS previous_payment_id,
       date_sub('second', lag(created_at) OVER alike, created_at) AS seconds_apart
FROM silver_payments
WHERE status = 'success' AND user_id <> '' AND merchant_id <> '' AND amount > 0
  AND currency IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (
    PARTITION BY user_id, merchant_id, currency, amount ORDER BY created_at, payment_id
)
QUALIFY seconds_apart <= 600
