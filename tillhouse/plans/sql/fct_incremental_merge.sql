SELECT f.* REPLACE (rank() OVER (ORDER BY first_seen, payment_id) AS payment_key),
       ifnull(strftime(created_at, '%Y-%m'), 'unknown') AS created_month
FROM fct_payments_after_deliveries AS f
JOIN (
    SELECT payment_id, min(ifnull(delivered_on, '-infinity')) AS first_seen
    FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM raw_payment_batches)
    GROUP BY ALL
) USING (payment_id)
