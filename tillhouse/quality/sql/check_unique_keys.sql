SELECT model_name, column_name, column_value, count(*) AS occurrences
FROM (
    SELECT model_name, column_name, column_value
    FROM checked_cells JOIN checked_columns USING (model_name, column_name)
    WHERE is_unique
    UNION ALL SELECT 'raw_payments', 'payment_id', payment_id FROM raw_payments
)
GROUP BY ALL
HAVING count(column_value) > 1
