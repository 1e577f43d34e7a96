SELECT ifnull(u.country_code, 'ZZ') AS home_country,
       p.country_code AS payment_country,
       nullif(u.country_code, 'ZZ') <> nullif(p.country_code, 'ZZ') AS is_cross_border,
       count(*) AS payments,
       round(avg(failed)::DECIMAL(38, 12), 4)::DOUBLE AS failure_rate,
       ifnull(sum(earned), 0) AS gmv_usd
FROM priced_payments AS p LEFT JOIN dim_user AS u USING (user_id)
GROUP BY ALL
