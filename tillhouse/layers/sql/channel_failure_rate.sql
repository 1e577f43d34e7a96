SELECT payment_method,
       count(payment_id) AS total_payments,
       sum(failed)::BIGINT AS failed_payments,
       round(avg(failed)::DECIMAL(38, 12), 4)::DOUBLE AS failure_rate
FROM priced_payments
GROUP BY ALL
