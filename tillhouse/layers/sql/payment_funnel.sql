SELECT status, count(payment_id) AS payments, sum(p.amount_usd) AS amount_usd
FROM priced_payments AS p
GROUP BY ALL
