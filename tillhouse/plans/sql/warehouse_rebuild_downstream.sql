SELECT country_code,
       count(*) AS payments,
       sum(earned) AS gmv_usd_before,
       sum(if(succeeded = 1, repriced, 0)) AS gmv_usd_after,
       sum(earned) - sum(returned) AS net_gmv_usd_before,
       gmv_usd_after - sum(if(refunded = 1, repriced, 0)) AS net_gmv_usd_after
FROM (
    SELECT *, try_cast(round(amount::DECIMAL(19, 2) * ifnull(latest_rate, fixed_rate), 2)
                       AS DECIMAL(18, 2)) AS repriced
    FROM priced_payments
    LEFT JOIN (SELECT * FROM latest_rates SEMI JOIN fixed_rates USING (currency)) USING (currency)
)
GROUP BY country_code
