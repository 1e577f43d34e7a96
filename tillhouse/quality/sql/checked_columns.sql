SELECT model_name,
       unnest(unique_columns || other_columns) AS column_name,
       generate_subscripts(unique_columns || other_columns, 1) <= len(unique_columns) AS is_unique
FROM (VALUES
    ('silver_payments', ['payment_id'], ['amount', 'status', 'created_at']),
    ('dim_user', ['user_key', 'user_id'], ['country_code']),
    ('dim_merchant', ['merchant_key', 'merchant_id'], []),
    ('dim_date', ['date_key', 'date_day'], []),
    ('dim_currency', ['currency_key', 'currency_code'], ['to_usd_rate']),
    ('fct_payments', ['payment_key', 'payment_id'],
     ['amount', 'amount_usd', 'status', 'country_code', 'created_at',
      'user_key', 'merchant_key', 'date_key', 'currency_key']),
    ('daily_kpi', ['date_day'], ['gmv_usd', 'success_rate']),
    ('daily_payment_summary', [], ['total_payments'])
) AS t (model_name, unique_columns, other_columns)
