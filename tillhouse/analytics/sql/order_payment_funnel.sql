SELECT first_method,
       count(*) AS order_count,
       sum(tries)::BIGINT AS attempts,
       sum(at_once)::BIGINT AS paid_first_try,
       sum(paid - at_once)::BIGINT AS paid_later,
       sum(1 - paid)::BIGINT AS unpaid,
       sum(paid * given_back)::BIGINT AS refunded_orders,
       round(avg(paid)::DECIMAL(38, 12), 4)::DOUBLE AS conversion_rate
FROM (
    SELECT first(payment_method ORDER BY refunded, created_at, payment_id) AS first_method,
           first(succeeded ORDER BY refunded, created_at, payment_id) AS at_once,
           sum(1 - refunded) AS tries, max(succeeded) AS paid, max(refunded) AS given_back
    FROM priced_payments
    WHERE order_id <> ''
    GROUP BY order_id
)
WHERE tries > 0
GROUP BY ALL
