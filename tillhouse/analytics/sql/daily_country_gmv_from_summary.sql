SELECT date_day, country_code,
       count(*) AS total_payments,
       sum(succeeded)::BIGINT AS success_payments,
       ifnull(sum(earned), 0) AS gmv_usd,
       round(avg(succeeded)::DECIMAL(38, 12), 4)::DOUBLE AS success_rate,
       round((gmv_usd / nullif(success_payments, 0))::DECIMAL(38, 7), 2)::DOUBLE
           AS avg_order_value_usd
FROM priced_payments
GROUP BY date_day, country_code
