SELECT p.*, r.rate_date, r.to_usd_rate, p.amount::DECIMAL(19, 2) AS wide_amount
FROM priced_payments AS p
ASOF LEFT JOIN dim_currency_rate AS r
    ON p.currency = r.currency_code AND p.paid_at::DATE >= r.rate_date
