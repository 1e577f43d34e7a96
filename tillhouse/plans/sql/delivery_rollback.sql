SELECT payment_id, b.payment_key,
       CASE WHEN a.payment_key IS NULL THEN 'removed'
            WHEN payment_id IN (
                SELECT payment_id FROM (
                    SELECT * EXCLUDE (payment_key, created_month) FROM fct_incremental_merge
                    INTERSECT SELECT * EXCLUDE payment_key FROM fct_payments_after_rollback
                )
            ) THEN 'unchanged'
            ELSE 'changed' END AS outcome,
       b.amount_usd AS amount_usd_before, a.status AS status_after,
       a.created_at AS created_at_after, a.amount_usd AS amount_usd_after
FROM fct_incremental_merge AS b
LEFT JOIN fct_payments_after_rollback AS a USING (payment_id)
WHERE payment_id IN (SELECT payment_id FROM raw_payment_batches WHERE delivered_on = '2024-05-03')
