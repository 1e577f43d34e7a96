SELECT *, try_cast(round(amount::DECIMAL(19, 2) * fixed_rate, 2) AS DECIMAL(18, 2)) AS amount_usd
FROM stream_feed_landing LEFT JOIN fixed_rates USING (currency)
WHERE on_time
