WITH numbered AS (
    SELECT date_day,
           count(*) AS total_payments,
           sum(succeeded)::BIGINT AS success_payments,
           sum(failed)::BIGINT AS failed_payments,
           sum(refunded)::BIGINT AS refund_payments,
           sum(earned) AS gmv_usd,
           round(avg(succeeded)::DECIMAL(38, 12), 4)::DOUBLE AS success_rate,
           rank() OVER (ORDER BY date_day NULLS LAST) AS n
    FROM priced_payments
    GROUP BY date_day
)
SELECT today.* EXCLUDE n,
       (SELECT round((sum(gmv_usd) / 7)::DECIMAL(38, 7), 2)::DOUBLE
        FROM numbered WHERE n BETWEEN today.n - 6 AND today.n) AS gmv_7d_avg,
       d.gmv_usd AS gmv_prev_day,
       round((today.gmv_usd / nullif(d.gmv_usd, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_dod_pct,
       w.gmv_usd AS gmv_prev_week,
       round((today.gmv_usd / nullif(w.gmv_usd, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_wow_pct
FROM numbered AS today
LEFT JOIN numbered AS d ON d.n = today.n - 1
LEFT JOIN numbered AS w ON w.n = today.n - 7
