SELECT count(*) AS rows_checked,
       count(*) FILTER (success_rate NOT BETWEEN 0 AND 1) AS failures,
       min(success_rate) AS min_success_rate,
       max(success_rate) AS max_success_rate,
       failures = 0 AS passed
FROM daily_payment_summary
