SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(shift) AS window_start,
       payment_method,
       count(*) AS total_payments,
       count(*) FILTER (status = 'failed') AS failed_payments,
       round((failed_payments / total_payments)::DECIMAL(38, 12), 4)::DOUBLE AS failure_rate,
       total_payments >= 10 AND 2 * failed_payments >= total_payments AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM live_events)
GROUP BY window_start, payment_method
