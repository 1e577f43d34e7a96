SELECT rate_strategy,
       round(sum(wide_amount * if(rate_strategy = 'daily_rate', to_usd_rate, fixed_rate)), 2)
           AS gmv_usd,
       sum(succeeded)::BIGINT AS success_payments
FROM (SELECT *, unnest(['fixed_latest', 'daily_rate']) AS rate_strategy FROM rated_payments)
WHERE succeeded = 1 AND (rate_strategy = 'daily_rate' OR currency_key IS NOT NULL)
GROUP BY ALL
