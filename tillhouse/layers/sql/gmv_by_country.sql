SELECT country_code,
       count(payment_id) AS payments,
       sum(earned) AS gmv_usd,
       sum(returned) AS refund_amount_usd,
       sum(earned) - sum(returned) AS net_gmv_usd
FROM priced_payments
GROUP BY ALL
