SELECT f.* REPLACE (try_cast(round(wide_amount * to_usd_rate, 2) AS DECIMAL(18, 2)) AS amount_usd),
       rate_date, to_usd_rate
FROM fct_payments AS f JOIN rated_payments USING (payment_id)
