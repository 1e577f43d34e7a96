SELECT date_day, country_code, currency,
       count(*) AS total_payments,
       sum(succeeded)::BIGINT AS success_payments,
       sum(failed)::BIGINT AS failed_payments,
       sum(refunded)::BIGINT AS refund_payments,
       round(avg(succeeded)::DECIMAL(38, 12), 4)::DOUBLE AS success_rate,
       sum(earned) AS gmv_usd,
       sum(returned) AS refund_amount_usd,
       sum(earned) - sum(returned) AS net_gmv_usd
FROM priced_payments
GROUP BY ALL
