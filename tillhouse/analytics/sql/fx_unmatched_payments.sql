SELECT payment_id, currency, amount,
       CASE WHEN paid_at IS NULL THEN 'no_paid_at'
            WHEN rate_date IS NOT NULL THEN 'null_rate'
            WHEN currency IN (SELECT currency_code FROM dim_currency_rate)
                THEN 'before_first_snapshot'
            ELSE 'no_snapshots' END AS reason
FROM rated_payments
WHERE succeeded = 1 AND to_usd_rate IS NULL
