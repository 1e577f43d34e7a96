SELECT * REPLACE (
           upper(trim(currency_code, ' ')) AS currency_code,
           try_cast(trim(to_usd_rate) AS DECIMAL(18, 6)) AS to_usd_rate),
       c.currency_code AS written_code
FROM raw_currencies AS c
