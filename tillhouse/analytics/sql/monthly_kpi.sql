WITH monthly AS (
    SELECT date_trunc('month', date_day)::DATE AS month_start,
           count(*) AS total_payments,
           ifnull(sum(earned), 0) AS gmv_usd,
           gmv_usd - ifnull(sum(returned), 0) AS net_gmv_usd,
           round(avg(succeeded)::DECIMAL(38, 12), 4)::DOUBLE AS success_rate,
           round(avg(failed)::DECIMAL(38, 12), 4)::DOUBLE AS failure_rate,
           round((sum(refunded) / nullif(sum(succeeded), 0))::DECIMAL(38, 12), 4)::DOUBLE
               AS refund_rate,
           round((gmv_usd / nullif(sum(succeeded), 0))::DECIMAL(38, 7), 2)::DOUBLE
               AS avg_order_value_usd
    FROM priced_payments
    WHERE date_day IS NOT NULL
    GROUP BY month_start
)
SELECT m.*,
       round((m.gmv_usd / nullif(p.gmv_usd, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_mom_pct
FROM monthly AS m LEFT JOIN monthly AS p ON p.month_start + INTERVAL 1 MONTH = m.month_start
