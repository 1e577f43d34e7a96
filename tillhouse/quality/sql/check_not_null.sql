SELECT model_name, payment_id, column_name
FROM checked_cells
WHERE column_value IS NULL AND model_name IN ('silver_payments', 'fct_payments')
