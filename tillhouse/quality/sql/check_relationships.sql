SELECT model_name, column_name, column_value, count(*) AS payments
FROM (
    SELECT 'silver_payments' AS model_name, 'user_id' AS column_name, user_id AS column_value
    FROM silver_payments ANTI JOIN dim_user USING (user_id)
    UNION ALL SELECT 'silver_payments', 'merchant_id', merchant_id
    FROM silver_payments ANTI JOIN dim_merchant USING (merchant_id)
    UNION ALL SELECT 'silver_payments', 'currency', currency
    FROM silver_payments ANTI JOIN dim_currency ON currency = currency_code
    UNION ALL SELECT 'fct_payments', 'user_key', user_key::VARCHAR
    FROM fct_payments ANTI JOIN dim_user USING (user_key)
    UNION ALL SELECT 'fct_payments', 'merchant_key', merchant_key::VARCHAR
    FROM fct_payments ANTI JOIN dim_merchant USING (merchant_key)
    UNION ALL SELECT 'fct_payments', 'date_key', date_key::VARCHAR
    FROM fct_payments ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fct_payments', 'currency_key', currency_key::VARCHAR
    FROM fct_payments ANTI JOIN dim_currency USING (currency_key)
)
WHERE column_value IS NOT NULL
GROUP BY ALL
