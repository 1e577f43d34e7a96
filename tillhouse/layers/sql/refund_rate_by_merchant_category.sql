SELECT category,
       sum(refunded)::BIGINT AS refund_payments,
       sum(succeeded)::BIGINT AS success_payments,
       round((sum(refunded) / nullif(sum(succeeded), 0))::DECIMAL(38, 12), 4)::DOUBLE AS refund_rate,
       sum(returned) AS refund_amount_usd
FROM priced_payments LEFT JOIN silver_merchants USING (merchant_id)
GROUP BY ALL
