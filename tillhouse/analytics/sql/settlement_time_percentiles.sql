SELECT payment_method,
       len(waits) AS payments,
       waits[(payments * 50 + 99) // 100] AS p50_seconds,
       waits[(payments * 90 + 99) // 100] AS p90_seconds,
       waits[(payments * 99 + 99) // 100] AS p99_seconds,
       waits[-1] AS max_seconds
FROM (
    SELECT payment_method, list_sort(list(date_sub('second', created_at, paid_at))) AS waits
    FROM silver_payments
    WHERE status = 'success' AND paid_at >= created_at AND NOT paid_at_corrected
    GROUP BY ALL
)
