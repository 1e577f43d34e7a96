SELECT payment_method,
       CASE WHEN age > 90 THEN 91 WHEN age > 30 THEN 31 WHEN age > 7 THEN 8
            WHEN age > 1 THEN 2 WHEN age >= 0 THEN 0 END AS min_age_days,
       count(*) AS pending_payments,
       count(*) FILTER (superseded) AS superseded_payments,
       ifnull(sum(if(superseded, 0, amount_usd)), 0) AS outstanding_usd
FROM (
    SELECT *,
           max(date_day) OVER () - date_day AS age,
           order_id <> '' AND max(succeeded) OVER (PARTITION BY order_id) = 1 AS superseded
    FROM priced_payments
)
WHERE status = 'pending'
GROUP BY ALL
