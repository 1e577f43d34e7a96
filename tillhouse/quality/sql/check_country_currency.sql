WITH placed AS (SELECT * FROM silver_payments WHERE country_code <> 'ZZ' AND currency <> '')
SELECT payment_id, country_code, currency, usual_currency
FROM placed
JOIN (
    SELECT country_code, first(currency ORDER BY n DESC, currency) AS usual_currency
    FROM (SELECT country_code, currency, count(*) AS n FROM placed GROUP BY ALL)
    GROUP BY ALL
) USING (country_code)
WHERE currency <> usual_currency
