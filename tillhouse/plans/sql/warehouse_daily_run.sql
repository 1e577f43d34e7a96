WITH tiers AS (
    SELECT DISTINCT ON (user_id) user_id, vip_level
    FROM cleaned_user_rows
    WHERE changed_at IS NULL OR changed_at < (SELECT max(delivered_on) FROM raw_payment_batches)
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
SELECT 'daily_kpi' AS model_name, date_day::VARCHAR AS group_value, total_payments AS payments, gmv_usd
FROM daily_kpi_after_gate
UNION ALL
SELECT 'gmv_by_country', country_code, payments, gmv_usd FROM gmv_by_country_after_gate
UNION ALL
SELECT 'currency_rate_impact', rate_strategy, success_payments, gmv_usd
FROM currency_rate_impact_after_gate
UNION ALL
SELECT 'vip_gmv_summary', vip_level::VARCHAR, count(*), sum(earned)
FROM priced_payments_after_gate LEFT JOIN tiers USING (user_id)
GROUP BY vip_level
