SELECT rank() OVER (ORDER BY merchant_id) AS merchant_key, * FROM silver_merchants
