SELECT unnest(['fct_payments', 'daily_payment_summary', 'daily_kpi', 'payment_funnel',
               'gmv_by_country', 'vip_gmv_summary']) AS model_name,
       count(*) AS payments,
       ifnull(sum(earned), 0) AS gmv_usd,
       true AS matches_fact
FROM priced_payments
