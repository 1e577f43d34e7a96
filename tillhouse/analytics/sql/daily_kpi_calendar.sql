WITH daily AS (
    SELECT date_day, count(payment_id) AS total_payments, ifnull(sum(earned), 0) AS gmv_usd
    FROM dim_date LEFT JOIN priced_payments USING (date_day)
    GROUP BY ALL
)
SELECT today.*,
       (SELECT if(count(*) = 7, round(avg(gmv_usd)::DECIMAL(38, 7), 2)::DOUBLE, NULL)
        FROM daily WHERE date_day BETWEEN today.date_day - 6 AND today.date_day) AS gmv_7d_avg,
       round((today.gmv_usd / nullif(d.gmv_usd, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_dod_pct,
       round((today.gmv_usd / nullif(w.gmv_usd, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_wow_pct
FROM daily AS today
LEFT JOIN daily AS d ON d.date_day = today.date_day - 1
LEFT JOIN daily AS w ON w.date_day = today.date_day - 7
