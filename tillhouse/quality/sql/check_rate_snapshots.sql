WITH used AS (
    SELECT r.currency_code, r.rate_date, r.to_usd_rate,
           max(p.paid_at::DATE - r.rate_date)::INTEGER AS max_age_days,
           count(p.payment_id) AS success_payments,
           ifnull(sum(p.amount), 0) AS amount_local
    FROM dim_currency_rate AS r
    LEFT JOIN rated_payments AS p
        ON p.status = 'success' AND p.currency = r.currency_code AND p.rate_date = r.rate_date
    GROUP BY ALL
), judged AS (
    SELECT u.currency_code, u.rate_date,
           CASE WHEN 20 * abs(u.to_usd_rate - e.to_usd_rate) > abs(e.to_usd_rate) THEN 'jump'
                WHEN max_age_days > 7 THEN 'stale' END AS problem,
           u.to_usd_rate, e.to_usd_rate AS previous_rate, max_age_days, success_payments, amount_local
    FROM used AS u
    ASOF LEFT JOIN (FROM dim_currency_rate WHERE to_usd_rate IS NOT NULL) AS e
        ON e.currency_code = u.currency_code AND e.rate_date < u.rate_date
), written AS (
    SELECT *, upper(trim(currency_code, ' ')) AS code,
           CASE WHEN regexp_full_match(rate_date, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(trim(rate_date) AS DATE) END AS day,
           try_cast(trim(to_usd_rate) AS DECIMAL(18, 6)) AS rate
    FROM raw_currency_rates
)
SELECT *, NULL AS raw_currency_code, NULL AS raw_rate_date, NULL AS raw_to_usd_rate
FROM judged
WHERE problem IS NOT NULL AND to_usd_rate IS NOT NULL
UNION ALL
SELECT code, day, 'unreadable', rate, previous_rate, max_age_days, ifnull(success_payments, 0),
       ifnull(amount_local, 0), w.currency_code, w.rate_date, w.to_usd_rate
FROM written AS w
LEFT JOIN judged AS j ON j.currency_code = code AND j.rate_date = day AND j.to_usd_rate IS NULL
WHERE ifnull(code, '') = '' OR day IS NULL OR rate IS NULL
