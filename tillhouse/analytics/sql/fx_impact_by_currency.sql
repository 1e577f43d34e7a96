SELECT currency,
       count(*) AS success_payments,
       sum(amount) AS amount_local,
       sum(amount_usd) AS gmv_fact_usd,
       round(sum(wide_amount * fixed_rate), 2) AS gmv_fixed_usd,
       round(sum(wide_amount * to_usd_rate), 2) AS gmv_daily_usd,
       round(sum(wide_amount * latest_rate), 2) AS gmv_latest_usd
FROM rated_payments LEFT JOIN latest_rates USING (currency)
WHERE succeeded = 1
GROUP BY ALL
