SELECT ifnull(strftime(created_at, '%Y-%m'), 'unknown') AS created_month,
       count(*) AS payments,
       count(DISTINCT user_key) AS distinct_users,
       count(DISTINCT merchant_key) AS distinct_merchants,
       ifnull(sum(amount_usd), 0) AS amount_usd,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM fct_payments
GROUP BY ALL
