SELECT *,
       if(status = 'success', amount_usd, 0) AS earned,
       if(status = 'refunded', amount_usd, 0) AS returned,
       (status = 'success')::INTEGER AS succeeded,
       (status = 'failed')::INTEGER AS failed,
       (status = 'refunded')::INTEGER AS refunded,
       created_at::DATE AS date_day
FROM (
    SELECT *, try_cast(round(amount::DECIMAL(19, 2) * fixed_rate, 2) AS DECIMAL(18, 2)) AS amount_usd
    FROM silver_payments LEFT JOIN fixed_rates USING (currency)
)
