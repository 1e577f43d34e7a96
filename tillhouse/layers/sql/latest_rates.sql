SELECT currency_code AS currency, arg_max(to_usd_rate, rate_date) AS latest_rate
FROM dim_currency_rate
WHERE to_usd_rate IS NOT NULL
GROUP BY ALL
