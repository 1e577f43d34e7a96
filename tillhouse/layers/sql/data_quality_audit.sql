SELECT total AS bronze_rows, total - ids AS duplicate_rows_removed, faults[1] AS null_country_fixed,
       faults[2] AS null_amount_filled, faults[3] AS illegal_status_normalized,
       faults[4] AS out_of_order_fixed, ids AS silver_rows,
       round((100 * (total - ids) / nullif(total, 0))::DECIMAL(38, 12), 3)::DOUBLE
           AS duplicate_rate_pct,
       round((100 * list_sum(faults) / nullif(total, 0))::DECIMAL(38, 12), 3)::DOUBLE
           AS dirty_rows_pct
FROM (
    SELECT count(*) AS total,
           count(DISTINCT [payment_id]) AS ids,
           [total - count(nullif(country_code, '')),
            total - count(amount),
            total - count(list_position(['pending', 'success', 'failed', 'refunded'], status_word)),
            count(nullif(paid_time < created_time, false))] AS faults
    FROM typed_payments
)
