SELECT *, failures = 0 AS passed
FROM (
    SELECT model_name, 'unique' AS check_type, column_name, count(occurrences) AS failures
    FROM checked_columns LEFT JOIN check_unique_keys USING (model_name, column_name)
    WHERE is_unique
    GROUP BY ALL
    UNION ALL
    SELECT model_name, 'not_null', column_name, count(n.column_name)
    FROM checked_columns
    LEFT JOIN (SELECT * FROM checked_cells WHERE column_value IS NULL) AS n
        USING (model_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT model_name, 'accepted_values', column_name,
           count(DISTINCT column_value)
               FILTER (column_value NOT IN ('pending', 'success', 'failed', 'refunded'))
    FROM checked_columns LEFT JOIN checked_cells USING (model_name, column_name)
    WHERE column_name = 'status'
    GROUP BY ALL
    UNION ALL
    SELECT model_name, 'relationships', column_name, ifnull(sum(payments), 0)::BIGINT
    FROM checked_columns LEFT JOIN check_relationships USING (model_name, column_name)
    WHERE model_name = 'fct_payments' AND NOT is_unique AND column_name LIKE '%key'
    GROUP BY ALL
    UNION ALL SELECT 'fct_payments', 'check_amounts_non_negative', NULL, count(*)
    FROM check_amounts_non_negative
    UNION ALL SELECT 'fct_payments', 'check_foreign_keys_resolve', NULL, count(*)
    FROM check_foreign_keys_resolve
    UNION ALL SELECT 'daily_payment_summary', 'check_success_rate_range', NULL, failures
    FROM check_success_rate_range
    UNION ALL SELECT 'daily_kpi', 'check_gmv_weekly_drop', NULL, count(*)
    FROM check_gmv_weekly_drop
    UNION ALL SELECT 'data_quality_audit', 'check_dirty_rate', NULL, (NOT passed)::BIGINT
    FROM check_dirty_rate
)
