WITH matched AS (
    SELECT DISTINCT ON (r.payment_id)
           r.payment_id AS refund_payment_id, r.amount AS refund_amount,
           s.payment_id AS original_payment_id, s.amount AS original_amount,
           (r.created_at::DATE - s.created_at::DATE)::INTEGER AS days_to_refund, r.created_at
    FROM silver_payments AS r
    LEFT JOIN (SELECT * FROM silver_payments WHERE status = 'success') AS s
        ON nullif(s.order_id, '') = r.order_id AND nullif(s.currency, '') = r.currency
        AND s.created_at <= r.created_at
    WHERE r.status = 'refunded'
    ORDER BY s.created_at DESC, s.payment_id
)
SELECT * EXCLUDE created_at,
       sum(refund_amount) FILTER (original_payment_id IS NOT NULL)
           OVER (PARTITION BY original_payment_id ORDER BY created_at, refund_payment_id)
           AS refunded_so_far,
       refunded_so_far > original_amount AS over_refunded
FROM matched
