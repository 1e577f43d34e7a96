WITH whole_weeks AS (
    SELECT date_trunc('week', date_day)::DATE AS week_start
    FROM dim_date
    GROUP BY ALL
    HAVING count(*) = 7
), weekly AS (
    SELECT merchant_id, date_trunc('week', date_day)::DATE AS week_start,
           sum(succeeded) AS successes, ifnull(sum(earned), 0) AS gmv
    FROM priced_payments SEMI JOIN dim_merchant USING (merchant_id)
    GROUP BY ALL
)
SELECT p.merchant_id, w.week_start, ifnull(c.gmv, 0) AS gmv_usd, p.gmv AS gmv_prev_week,
       round((gmv_usd / nullif(p.gmv, 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE AS gmv_wow_pct
FROM (SELECT * FROM weekly SEMI JOIN whole_weeks USING (week_start)) AS p
JOIN whole_weeks AS w ON w.week_start = p.week_start + 7
LEFT JOIN weekly AS c ON c.merchant_id = p.merchant_id AND c.week_start = w.week_start
WHERE p.successes >= 5 AND p.gmv > 0 AND ifnull(c.gmv, 0) < 0.7 * p.gmv
