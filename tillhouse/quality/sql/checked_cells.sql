SELECT model_name, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS column_value,
       cells ->> 'payment_id' AS payment_id
FROM (
    SELECT 'silver_payments' AS model_name, to_json(t) AS cells
    FROM (SELECT payment_id, amount, status, created_at FROM silver_payments) AS t
    UNION ALL SELECT 'dim_user', to_json(t)
    FROM (SELECT user_key, user_id, country_code FROM dim_user) AS t
    UNION ALL SELECT 'dim_merchant', to_json(t)
    FROM (SELECT merchant_key, merchant_id FROM dim_merchant) AS t
    UNION ALL SELECT 'dim_date', to_json(t)
    FROM (SELECT date_key, date_day FROM dim_date) AS t
    UNION ALL SELECT 'dim_currency', to_json(t)
    FROM (SELECT * EXCLUDE currency_name FROM dim_currency) AS t
    UNION ALL SELECT 'fct_payments', to_json(t)
    FROM (SELECT * EXCLUDE (order_id, currency, payment_method, paid_at) FROM fct_payments) AS t
    UNION ALL SELECT 'daily_kpi', to_json(t)
    FROM (SELECT date_day, gmv_usd, success_rate FROM daily_kpi) AS t
    UNION ALL SELECT 'daily_payment_summary', to_json(t)
    FROM (SELECT total_payments FROM daily_payment_summary) AS t
)
