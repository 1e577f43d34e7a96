SELECT * REPLACE (
           upper(trim(currency_code, ' ')) AS currency_code,
           CASE WHEN regexp_full_match(rate_date, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(trim(rate_date) AS DATE) END AS rate_date,
           try_cast(trim(to_usd_rate) AS DECIMAL(18, 6)) AS to_usd_rate)
FROM raw_currency_rates
