WITH monthly AS (
    SELECT country_code, date_trunc('month', date_day)::DATE AS month_start,
           count(*) AS attempts, sum(succeeded) AS successes,
           (100 * ifnull(sum(earned), 0))::HUGEINT AS cents
    FROM priced_payments
    WHERE date_day IS NOT NULL
    GROUP BY country_code, month_start
), steps AS (
    SELECT country_code, month_start, ifnull(p.cents, 0) AS was, ifnull(m.cents, 0) AS became,
           ifnull(was * ifnull(m.attempts, 0) // p.attempts, became) AS by_traffic,
           ifnull(was * ifnull(m.successes, 0) // nullif(p.successes, 0), became) AS by_conversion
    FROM monthly AS m
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly) AS p
        USING (country_code, month_start)
)
SELECT country_code, month_start,
       became * 0.01 AS gmv_usd, was * 0.01 AS gmv_prev_month,
       (by_traffic - was) * 0.01 AS traffic_effect_usd,
       (by_conversion - by_traffic) * 0.01 AS conversion_effect_usd,
       (became - by_conversion) * 0.01 AS order_value_effect_usd
FROM steps
WHERE month_start > (SELECT min(month_start) FROM monthly)
  AND month_start <= (SELECT max(month_start) FROM monthly)
