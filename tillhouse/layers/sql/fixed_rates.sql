SELECT DISTINCT ON (currency_code) currency_code AS currency, currency_key, to_usd_rate AS fixed_rate
FROM dim_currency
ORDER BY currency_code, currency_key
