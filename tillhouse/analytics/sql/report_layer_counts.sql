SELECT unnest(['bronze.raw_payments', 'gold.fct_payments']) AS table_name,
       unnest([count(*), count(DISTINCT payment_id)]) AS row_count
FROM raw_payments
