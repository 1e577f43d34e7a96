SELECT model_name, status AS status_value, count(*) AS occurrences,
       CASE WHEN regexp_full_match(status, '(?i) *(pending|success) *') THEN lower(trim(status))
            WHEN regexp_full_match(status, '(?i) *(refunded|refund|chargeback) *') THEN 'refunded'
            ELSE 'failed' END AS cleaned_status
FROM (
    SELECT 'raw_payments' AS model_name, status FROM raw_payments
    UNION ALL SELECT 'silver_payments', status FROM silver_payments
)
WHERE status NOT IN ('pending', 'success', 'failed', 'refunded')
GROUP BY model_name, status
