SELECT date_day, p.country_code,
       count(*) AS success_payments,
       count(*) - count(to_usd_rate) AS unrated_payments,
       count(*) - count(user_key + merchant_key + currency_key) AS unresolved_payments,
       ifnull(round(sum(wide_amount * to_usd_rate), 2), 0) AS gmv_usd
FROM rated_payments AS p
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_merchant USING (merchant_id)
WHERE succeeded = 1
GROUP BY ALL
