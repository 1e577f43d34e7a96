SELECT ifnull(strftime(created_at, '%Y-%m'), 'unknown') AS created_month,
       currency,
       count(*) AS payments,
       ifnull(sum(amount_usd), 0) AS amount_usd_before,
       ifnull(sum(if(strftime(created_at, '%Y-%m') = '2024-03' AND closing_rate IS NOT NULL,
                     try_cast(round(amount::DECIMAL(19, 2) * closing_rate, 2) AS DECIMAL(18, 2)),
                     amount_usd)), 0) AS amount_usd_after
FROM priced_payments
LEFT JOIN (
    SELECT currency_code AS currency, arg_max(to_usd_rate, rate_date) AS closing_rate
    FROM dim_currency_rate
    WHERE to_usd_rate IS NOT NULL AND rate_date <= DATE '2024-03-31'
    GROUP BY ALL
) USING (currency)
GROUP BY ALL
