SELECT currency_code, rate_date,
       min(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date
                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_rate_date,
       max(to_usd_rate) AS to_usd_rate
FROM silver_currency_rates
WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL
GROUP BY currency_code, rate_date
