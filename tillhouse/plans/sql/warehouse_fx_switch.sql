WITH converted AS (
    SELECT 'fixed_latest' AS strategy, * FROM fct_payments
    UNION ALL BY NAME SELECT 'daily_rate' AS strategy, * FROM fct_payments_daily_fx
), earnings AS (
    SELECT strategy, amount_usd, merchant_key IS NOT NULL AS has_merchant,
           user_key IS NOT NULL AS has_user, created_at IS NOT NULL AS is_dated,
           date_trunc('month', registered_at) <= created_at AS in_cohort
    FROM converted LEFT JOIN (SELECT user_key, registered_at FROM dim_user) USING (user_key)
    WHERE status = 'success'
), sizes(report_name, row_count) AS (
    SELECT 'daily_payment_summary', count(*) FROM daily_payment_summary
    UNION ALL SELECT 'daily_kpi', count(*) FROM daily_kpi
    UNION ALL SELECT 'gmv_by_country', count(*) FROM gmv_by_country
    UNION ALL SELECT 'vip_gmv_summary', count(*) FROM vip_gmv_summary
    UNION ALL SELECT 'cross_border_flows', count(*) FROM cross_border_flows
    UNION ALL SELECT 'monthly_kpi', count(*) FROM monthly_kpi
    UNION ALL SELECT 'user_payment_profile', count(*) FROM user_payment_profile
    UNION ALL SELECT 'user_cohort_retention', count(*) FROM user_cohort_retention
    UNION ALL SELECT 'merchant_gmv_concentration', count(*) FROM merchant_gmv_concentration
)
SELECT rate_strategy, report_name, row_count,
       ifnull(sum(amount_usd) FILTER (CASE report_name
           WHEN 'monthly_kpi' THEN is_dated
           WHEN 'user_payment_profile' THEN has_user
           WHEN 'user_cohort_retention' THEN in_cohort
           WHEN 'merchant_gmv_concentration' THEN has_merchant
           ELSE true END), 0) AS gmv_usd
FROM sizes
CROSS JOIN (VALUES ('fixed_latest'), ('daily_rate')) AS s(rate_strategy)
LEFT JOIN earnings ON strategy = rate_strategy
GROUP BY ALL
